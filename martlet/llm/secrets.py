"""Find secrets in texts: known forms by pattern, unknown ones by sliding-window entropy.

Everything is built from Spark's own functions. Known forms are keyword
assignments, access keys and long hexadecimal runs. Beyond them, every long
run of one character class is a candidate. A window slides over it, and the
window's Shannon entropy follows from how often each character occurs in
it; only the counts of the character that enters and the one that leaves
change from one window to the next. A run whose busiest window passes its
class's limit is a secret unless the allow-list names it.

Positions count code points from 0, the end is exclusive. Missing and empty
texts have no spans.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import log2
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start: int, rank: int, kind: string, end: int>"


@dataclass(frozen=True)
class Form:
    """A kind of secret: its pattern and the least length of ``group`` for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Runs of ``characters`` with a window of ``window`` characters whose entropy reaches ``bits``.

    Runs that match a pattern of ``allowed`` are no secrets. With ``alone``,
    only runs without another letter or digit beside them count.
    """

    kind: str
    characters: str
    window: int
    bits: float
    allowed: tuple[str, ...] = ()
    alone: bool = False

    @property
    def pattern(self) -> str:
        run = f"{self.characters}{{{self.window},}}"
        return f"(?<![0-9A-Za-z]){run}+(?![0-9A-Za-z])" if self.alone else run


FORMS = (
    Form("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    # Runs end where their characters do, so the least length can stand in the pattern.
    Form("access", r"AKIA[A-Z0-9]{12,}"),
    Form("hex", r"[0-9a-f]{32,}"),
)
# A long word or name with a number or year after it.
NUMBERED = r"^[A-Za-z]+[0-9]{1,4}$"
# In paths and titles, letters and digits seldom touch; keys of mixed case have both cases and touching ones.
TITLES = (r"^[^A-Z]*$", r"^[^a-z]*$", r"^(?!.*([A-Za-z][0-9]|[0-9][A-Za-z]))")
# The last three have limits that 999 of 1000 random keys of 20 characters reach: base32 keys for those
# of one case, whose alphabet is the smallest there, and base62 keys for mixed case.
CLASSES = (
    CharacterClass("hex_entropy", "[0-9A-Fa-f]", 20, 3.0),
    CharacterClass("text_entropy", "[0-9A-Za-z+/_=-]", 24, 4.0),
    CharacterClass("lower_entropy", "[0-9a-z]", 20, 3.14, (NUMBERED,), alone=True),
    CharacterClass("upper_entropy", "[0-9A-Z]", 20, 3.14, (NUMBERED,), alone=True),
    CharacterClass("mixed_entropy", "[0-9A-Za-z+/_=-]", 20, 3.48, (NUMBERED, *TITLES)),
)
# Not secrets though varied: runs without a digit, without a letter, and UUIDs.
ALLOWED = (r"^[^0-9]*$", r"^[^A-Za-z]*$", r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$")


def _matches(text: Column, pattern: str, kind: str, rank: int, wanted) -> Column:
    """Spans of ``pattern`` in ``text`` for which ``wanted(match)`` holds.

    What lies between the matches, from ``split``, gives their positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("match"))
    none = F.array().cast(f"array<{SPAN}>")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["before"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        keep = pair["match"].isNotNull() & wanted(pair["match"])
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])
    # Most texts have no match at all, and one search settles those.
    return F.when(text.rlike(pattern), spans).otherwise(none)


# Every character that a candidate may have; each has its count at its own place in a string of counts.
ALPHABET = digits + ascii_letters + "+/_=-"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def highest_entropy(run: Column, window: int) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` consecutive characters of ``run``.

    A window's entropy is log2(window) less the mean of log2(count) over its
    characters. So the sum of count * log2(count) is kept, and as the window
    moves on, it changes only by what one character more or less of a kind
    adds to it. ``run`` has characters of ``ALPHABET`` only.
    """
    weights = [n * log2(n) if n else 0.0 for n in range(window + 1)]
    added = F.array(*[F.lit(b - a) for a, b in zip(weights, weights[1:])])

    def moved(state: Column, character: Column, by: int) -> Column:
        """The state when the window gains (1) or loses (-1) a character."""
        def counted(at: Column) -> Column:
            return _bound(F.ascii(F.substring(state["counts"], at, F.lit(1))) - ord("0"), lambda n: F.struct(
                F.overlay(state["counts"], F.char(n + ord("0") + by), at, F.lit(1)).alias("counts"),
                (state["sum"] + by * F.element_at(added, n + max(by, 0))).alias("sum")))

        return _bound(F.instr(F.lit(ALPHABET), character), counted)

    def slide(state: Column, pair: Column) -> Column:
        return _bound(moved(state, pair["leaves"], -1), lambda fewer: _bound(
            moved(fewer, pair["enters"], 1), lambda after: F.struct(
                after["counts"], after["sum"], F.least(state["least"], after["sum"]).alias("least"))))

    def least_sum(characters: Column) -> Column:
        none = F.struct(F.lit("0" * len(ALPHABET)).alias("counts"), F.lit(0.0).alias("sum"))
        first = F.aggregate(F.slice(characters, 1, window), none, lambda state, c: moved(state, c, 1))
        moves = F.greatest(F.size(characters) - window, F.lit(0))
        pairs = F.zip_with(F.slice(characters, F.lit(1), moves), F.slice(characters, F.lit(window + 1), moves),
                           lambda leaves, enters: F.struct(leaves.alias("leaves"), enters.alias("enters")))
        return _bound(first, lambda start: F.aggregate(
            pairs, F.struct(start["counts"], start["sum"], start["sum"].alias("least")), slide,
            lambda state: state["least"]))

    return F.log2(F.lit(float(window))) - _bound(F.split(run, ""), least_sum) / window


def base_spans(text: Column, forms: tuple[Form, ...] = FORMS) -> Column:
    """Spans of the known forms, by start and then in the order of ``forms``."""
    def long_enough(form: Form):
        return lambda match: F.length(F.regexp_extract(match, form.pattern, form.group)) >= form.least

    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_matches(text, form.pattern, form.kind, rank, long_enough(form))
                                   for rank, form in enumerate(forms)]))


def entropy_spans(text: Column, rank: int, each: CharacterClass, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Spans of the high-entropy runs of one character class."""
    def secret(run: Column) -> Column:
        named = reduce(lambda a, b: a | b, [run.rlike(p) for p in (*allowed, *each.allowed)], F.lit(False))
        return ~named & (highest_entropy(run, each.window) >= each.bits)

    return _matches(F.coalesce(text, F.lit("")), each.pattern, each.kind, rank, secret)


def _beyond(spans: Column, taken: Column) -> Column:
    """Those of ``spans`` that don't lie wholly inside one of ``taken``."""
    return F.filter(spans, lambda s: ~F.exists(taken, lambda t: (t["start"] <= s["start"]) & (s["end"] <= t["end"])))


def _blanked(text: Column, spans: Column) -> Column:
    """``text`` with spaces in place of ``spans``, so that all else keeps its position."""
    def step(state: Column, span: Column) -> Column:
        start = F.greatest(state["at"], span["start"])
        between = F.substring(text, state["at"] + 1, start - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.concat(state["text"], between, F.repeat(F.lit(" "), span["end"] - start)).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    blanked = F.aggregate(spans, start, step,
                          lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, blanked).otherwise(text)


# No secret goes on over a line break, or over a single space that isn't beside the sign of an assignment.
# A text is cut after these, so that work and copies grow with the length of a piece, not with that of the text.
PIECE_END = r"(?<=\n)|(?<=(?<![:= ]) )(?![:= ])"
# The shortest secret of a known form: a five-letter keyword, a sign and eight characters.
SHORTEST = 14
PIECES_AT_ONCE = 1024


def _pieces(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), PIECE_END, -1)


def _placed(pieces: Column, least: int) -> Column:
    """The pieces of at least ``least`` characters with their positions in the text.

    Positions are added up within blocks and then over blocks, since an array
    is copied whenever something is added to it.
    """
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, piece: string>>").alias("found"))

    def step(state: Column, piece: Column) -> Column:
        one = F.array(F.struct(state["at"].alias("start"), piece.alias("piece")))
        return F.struct((state["at"] + F.length(piece)).alias("at"), F.when(
            F.length(piece) >= least, F.concat(state["found"], one)).otherwise(state["found"]).alias("found"))

    def join(state: Column, block: Column) -> Column:
        moved = F.transform(block["found"], lambda f: F.struct((f["start"] + state["at"]).alias("start"), f["piece"]))
        return F.struct((state["at"] + block["at"]).alias("at"), F.when(
            F.size(moved) > 0, F.concat(state["found"], moved)).otherwise(state["found"]).alias("found"))

    blocks = _bound(pieces, lambda every: F.transform(
        F.sequence(F.lit(1), F.size(every), F.lit(PIECES_AT_ONCE)),
        lambda at: F.aggregate(F.slice(every, at, F.lit(PIECES_AT_ONCE)), none, step)))
    return F.aggregate(blocks, none, join, lambda state: state["found"])


def _piece_secrets(piece: Column, classes: tuple[CharacterClass, ...]) -> Column:
    """The spans of known forms in ``piece``, and those with high-entropy runs added."""
    def with_runs(base: Column, rest: Column) -> Column:
        runs = F.array(*[entropy_spans(rest, rank, each) for rank, each in enumerate(classes, start=len(FORMS))])
        return F.array_sort(F.aggregate(runs, base, lambda taken, more: F.concat(taken, _beyond(more, taken))))

    return _bound(base_spans(piece), lambda base: F.struct(
        base.alias("base"), _bound(_blanked(piece, base), lambda rest: with_runs(base, rest)).alias("all")))


def _shortest(classes: tuple[CharacterClass, ...]) -> int:
    return min(SHORTEST, *[each.window for each in classes])


def find_secrets(df: DataFrame, text_col: str = "text", into: str = "secrets",
                 classes: tuple[CharacterClass, ...] = CLASSES) -> DataFrame:
    """Add the struct ``into`` with arrays ``base`` and ``all`` of spans; a column of that name is replaced.

    ``all`` adds the high-entropy runs of what the known forms leave of the
    text. Runs of different classes may overlap, but none lies inside one of
    an earlier class.
    """
    def moved(spans: Column, by: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            (s["start"] + by).alias("start"), s["rank"], s["kind"], (s["end"] + by).alias("end")))

    def in_text(place: Column) -> Column:
        return _bound(_piece_secrets(place["piece"], classes), lambda found: F.struct(
            moved(found["base"], place["start"]).alias("base"), moved(found["all"], place["start"]).alias("all")))

    found = F.transform(_placed(_pieces(F.col(f"`{text_col}`")), _shortest(classes)), in_text)
    return df.withColumn(into, _bound(found, lambda each: F.struct(
        F.flatten(each["base"]).alias("base"), F.flatten(each["all"]).alias("all"))))


def without_secrets(text: Column, mark: str = "[REDACTED]", classes: tuple[CharacterClass, ...] = CLASSES) -> Column:
    """``text`` with every secret that ``find_secrets`` finds replaced by ``mark``; missing text stays missing."""
    clean = F.transform(_pieces(text), lambda piece: F.when(
        F.length(piece) >= _shortest(classes), redacted(piece, _piece_secrets(piece, classes)["all"], mark)).otherwise(piece))
    return F.when(text.isNotNull(), F.array_join(clean, ""))


def redacted(text: Column, spans: Column, mark: str = "[REDACTED]") -> Column:
    """``text`` with every span, and each overlapping group of spans, replaced by ``mark``.

    For long texts with very many secrets, ``without_secrets`` is far quicker.
    """
    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["text"], between, F.lit(mark))).otherwise(state["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    replaced = F.aggregate(spans, start, step,
                           lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, replaced).otherwise(text)


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
