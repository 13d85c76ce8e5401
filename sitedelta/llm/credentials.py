"""Detect and redact credentials using only built-in Spark functions.

Some secrets are recognizable by format alone. Other values, such as a username, short password or
server address, are only sensitive next to the rest of a login. All candidate spans are found first;
an interval join within each scope then keeps the weak ones that have a complementary span nearby.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitedelta.llm.lookups import pack_rows, row_key
from sitedelta.operators.skew import join_lookup
from sitedelta.sources.scratch import materialize

MAX_LINK_DISTANCE = 200
SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
BREAK = "break"


@dataclass(frozen=True)
class CredentialPattern:
    """Detection rule for one kind of span. Matches are leftmost and non-overlapping within a kind.

    A ``weak`` match requires a complementary span nearby. ``marks`` is a substring prefilter: text
    containing none of them cannot match and is skipped. Matches must also pass the ``valid`` regex.
    """

    kind: str
    role: str
    pattern: str
    weak: bool = True
    marks: tuple[str, ...] = ()
    valid: str = ""


_VALUE_CHAR = "[A-Za-z0-9+/_.=-]"
_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_ANY_VALUE = r"""[^\s"',;]+"""
_KEY_CHAR = "[A-Za-z0-9+/]"
_SECRET_NAME = "(?:password|passwd|secret|token|api_?key)"
# A value ends at its closing quote. Without one, it ends at whitespace or at a separator followed
# by another setting or the end of a list.
_WHOLE_VALUE = (
    r"""(?=[^\s"',;])(?:(?<=")(?:[^"\\\n]++|\\[^\n])++"|(?<=')(?:[^'\\\n]++|\\[^\n])++'"""
    r"""|(?:[^\s"',;&]++|["',;&]++(?![\s)\]}]|$|\w[\w\x20-]*+["']?[:=]))++)"""
)

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        f"(?i){_SECRET_NAME}{_ASSIGNMENT}{_VALUE_CHAR}+",
        weak=False,
        marks=(":", "="),
        valid=f"^[A-Za-z_]+{_ASSIGNMENT}{_VALUE_CHAR}{{6}}",
    ),
    CredentialPattern(
        "access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", weak=False, marks=("AKIA",)
    ),
    CredentialPattern("hex", SECRET, "[0-9a-f]{24,}", weak=False),
    # Same as "assign", for values that continue with characters outside _VALUE_CHAR.
    CredentialPattern(
        "whole_value",
        SECRET,
        f"(?i){_SECRET_NAME}{_ASSIGNMENT}(?={_VALUE_CHAR}{{6}}){_WHOLE_VALUE}",
        weak=False,
        marks=(":", "="),
        valid=f"(?s)^[A-Za-z_]+{_ASSIGNMENT}{_VALUE_CHAR}++.",
    ),
    CredentialPattern(
        "account",
        IDENTIFIER,
        f"(?i)(?<![a-z])(?:user(?:_?name)?|uid|login|(?:client|app|key|account)_?s?id)"
        f"{_ASSIGNMENT}{_ANY_VALUE}",
        marks=(":", "="),
    ),
    CredentialPattern(
        "passphrase",
        SECRET,
        f"(?i)(?<![a-z])(?:(?:pwd|pass(?:phrase)?|(?:access|secret|private)_?key){_ASSIGNMENT}"
        f"|passw(?:or)?d(?>{_ASSIGNMENT})(?!{_VALUE_CHAR}{{6}})){_WHOLE_VALUE}",
        marks=(":", "="),
    ),
    CredentialPattern(
        "url_login", SECRET, r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", marks=("://",)
    ),
    CredentialPattern(
        "bare_key",
        SECRET,
        f"(?<![A-Za-z0-9+/_.-])(?={_KEY_CHAR}{{32}})"
        f"(?={_KEY_CHAR}*[a-z])(?={_KEY_CHAR}*[A-Z])(?={_KEY_CHAR}*[0-9]){_KEY_CHAR}+={{0,2}}",
        marks=tuple("0123456789"),
    ),
    CredentialPattern(
        "endpoint",
        ENDPOINT,
        f"(?i)(?<![a-z])(?:[a-z][a-z0-9+]{{1,15}}+://|(?:host(?:name)?|server|endpoint){_ASSIGNMENT})"
        f"{_ANY_VALUE}",
        marks=(":", "="),
    ),
    # A blank line or a [section] header ends a scope.
    CredentialPattern(
        BREAK, BREAK, r"\n(?=[\x20\t\r]*+\n|\[[^\]\n]++\][\x20\t\r]*+\n)"
    ),
)
BASE_KINDS = ("assign", "access", "hex")
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
_UTF32_BOM = b"\x00\x00\xfe\xff"


def _get_pattern_field(field: str) -> Column:
    return F.get(F.lit([getattr(rule, field) for rule in CREDENTIAL_PATTERNS]), "part")


def _find_matches(rule: CredentialPattern, text: Column) -> Column:
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    return (
        F.when(reduce(or_, map(text.contains, rule.marks)), matches)
        if rule.marks
        else matches
    )


def _steps(rule: CredentialPattern, text: Column, matches: Column) -> Column:
    """Return each match's preceding gap and length in code points, and whether it is valid."""

    def build_step(match: Column, gap: Column) -> Column:
        fields = F.length(gap).alias("gap"), F.length(match).alias("length")
        return F.struct(*fields, match.rlike(rule.valid).alias("valid"))

    gaps = F.slice(F.split(text, rule.pattern), 1, F.array_size(matches))
    return F.when(F.array_size(matches) > 0, F.zip_with(matches, gaps, build_step))


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return ``key, scope, part, start, end`` for every candidate span.

    Offsets are in code points, with ``end`` exclusive. They are running sums of gap and match
    lengths, so cost is linear in text length regardless of the number of matches. Only the lengths
    are shuffled.
    """
    text = F.col("text")
    *credential_rules, break_rule = CREDENTIAL_PATTERNS
    matched_df = docs.select(
        "doc_id",
        text,
        *(_find_matches(rule, text).alias(rule.kind) for rule in credential_rules),
    )
    has_match = reduce(or_, (F.array_size(rule.kind) > 0 for rule in credential_rules))
    matched_df = matched_df.withColumn(
        BREAK, F.when(has_match, _find_matches(break_rule, text))
    )
    steps = F.array(
        *(_steps(rule, text, F.col(rule.kind)) for rule in CREDENTIAL_PATTERNS)
    )
    exploded_df = (
        matched_df.select(
            row_key().alias("key"), F.posexplode(steps).alias("part", "steps")
        )
        .filter(F.col("steps").isNotNull())
        .dropDuplicates(["key", "part"])
        .select("key", "part", F.posexplode("steps").alias("rank", "step"))
    )
    pattern_window = Window.partitionBy("key", "part").orderBy("rank")
    document_window = Window.partitionBy("key").orderBy("start")
    return (
        exploded_df.withColumn(
            "end", F.sum(F.col("step.gap") + F.col("step.length")).over(pattern_window)
        )
        .filter("step.valid")
        .withColumn("start", F.col("end") - F.col("step.length"))
        .withColumn(
            "scope",
            F.count_if(_get_pattern_field("role") == BREAK).over(document_window),
        )
        .filter(_get_pattern_field("role") != BREAK)
        .select("key", "scope", "part", "start", "end")
    )


def filter_candidate_spans(
    candidates: DataFrame, reach: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Keep strong spans, and weak spans with a complementary span within ``reach`` code points.

    A secret is complemented by an identifier or endpoint, and vice versa. The interval join uses
    bins of ``reach`` code points. Each bin is aggregated to its minimum start and maximum end,
    which gives an exact proximity check without a pairwise join of spans.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        return F.explode(F.sequence(F.floor(start / reach), F.floor(end / reach)))

    start = F.col("start")
    end = F.col("end")
    is_secret = _get_pattern_field("role") == SECRET
    join_keys = ["key", "scope", "cell", "secret"]
    bin_bounds_df = (
        candidates.withColumns({"cell": explode_bins(start, end), "secret": is_secret})
        .groupBy(*join_keys)
        .agg(F.min(start).alias("first"), F.max(end).alias("last"))
    )
    confirmed_weak_df = (
        candidates.filter(_get_pattern_field("weak"))
        .withColumns(
            {"cell": explode_bins(start - reach, end + reach), "secret": ~is_secret}
        )
        .join(bin_bounds_df, join_keys)
        .filter((F.col("first") <= end + reach) & (F.col("last") >= start - reach))
    )
    strong_df = candidates.filter(~_get_pattern_field("weak"))
    return strong_df.unionByName(
        confirmed_weak_df.select(*candidates.columns).distinct()
    )


def _with_spans(keyed_df: DataFrame, docs: DataFrame, reach: int) -> DataFrame:
    if reach < 1:
        raise ValueError("The reach must be at least one code point")
    span = F.struct(_get_pattern_field("kind").alias("kind"), "start", "end").alias(
        "span"
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "part", span)))["span"]
    spans_df = filter_candidate_spans(materialize(find_candidate_spans(docs)), reach)
    joined_df = join_lookup(
        keyed_df,
        spans_df.groupBy("key").agg(sorted_spans.alias("spans")),
        ["key"],
        "left",
    )
    return joined_df.withColumn(
        "spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    )


def find_credentials(docs: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Return each ``doc_id`` with its credential ``spans`` as ``(kind, start, end)`` structs.

    Spans are sorted by start, then in ``CREDENTIAL_PATTERNS`` order. Different kinds may overlap.
    Null, empty and clean texts get an empty array. Each row is evaluated on its own text, even if
    its id is null or duplicated.
    """
    keys_df = materialize(docs.select(row_key().alias("key")))
    return _with_spans(keys_df, docs, reach).select("key.doc_id", "spans")


def redact_credentials(
    docs: DataFrame, replacement: str = "[REDACTED]", reach: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Replace each run of overlapping or adjacent credential spans with ``replacement``.

    Other columns and texts without spans, including nulls, are unchanged.
    """
    text = F.col("row.text")
    utf32_bytes = F.col("wide")
    spans = F.col("spans")

    def slice_text(start: Column, end: Column) -> Column:
        # UTF-32 uses four bytes per code point, so slicing does not need to scan the text.
        data = F.substring(
            utf32_bytes, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
        )
        return F.decode(F.concat(F.lit(_UTF32_BOM), data), "UTF-32")

    # With starts and ends sorted independently, each gap runs from an end to the next start.
    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    next_starts = F.slice(starts, 2, F.size(spans))
    gaps = F.zip_with(
        ends,
        next_starts,
        lambda end, next_start: F.when(end < next_start, slice_text(end, next_start)),
    )
    head = slice_text(F.lit(0), F.array_min(starts))
    tail = slice_text(F.array_max(ends), F.length(text))
    redacted = F.when(
        F.size(spans) > 0, F.concat_ws(replacement, head, gaps, tail)
    ).otherwise(text)
    return (
        _with_spans(pack_rows(docs), docs, reach)
        .withColumn("wide", F.when(F.size(spans) > 0, F.encode(text, "UTF-32")))
        .select(F.col("row").withField("text", redacted).alias("row"))
        .select("row.*")
    )
