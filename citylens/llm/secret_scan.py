"""Secrets, found by linking the parts of a credential with built-in functions only.

A credential has up to three parts: who (an identifier), the proof (a secret) and where (an endpoint).
Strong patterns are reported wherever they match. A weak candidate, such as a user name or a
random-looking string, is reported only if an interval join finds a complementary part near it, in the
same scope: a paragraph, or a section of a configuration file.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylens.llm.frames import temp_column_name, text_key
from citylens.llm.spans import find_matches, let, redact
from citylens.operators.skew import join_lookup
from citylens.session import stage

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

# The most code points between two parts of one credential.
MAX_LINK_DISTANCE = 200

# A blank line, a "[section]" heading or a "---" rule begins a new scope.
SCOPE_DELIMITER_PATTERN = r"\n(?=[ \t\r]*+\n|\[[^\[\]\n]++\][ \t\r]*+\n|---)"


@dataclass(frozen=True)
class CredentialPattern:
    """A kind of credential part. A match counts if it also has ``accept``; for ``hint``, see ``find_matches``."""

    kind: str
    role: str
    pattern: str
    weak: bool = False
    accept: str = ""
    hint: str = ""


_VALUE_CHAR = "[A-Za-z0-9+/_.=-]"
_ASSIGNMENT = r"""["']? *+[:=] *+["']?"""
_ADDRESS = r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+(?::[0-9]{2,5})?"

STRONG_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}{_VALUE_CHAR}++",
        accept=rf"^\w++{_ASSIGNMENT}{_VALUE_CHAR}{{6}}",
        hint="[:=]",
    ),
    CredentialPattern("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}+"),
    CredentialPattern("hex", SECRET, "[0-9a-f]{24,}+"),
)

WEAK_PATTERNS = (
    CredentialPattern(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name|_?id)?|login|uid|(?:client|account|app|key)_?id){_ASSIGNMENT}[A-Za-z0-9_.@-]{{2,}}+",
        weak=True,
        hint="[:=]",
    ),
    CredentialPattern(
        "password",
        SECRET,
        rf"""(?i)(?<![a-z])(?:(?:pwd|pass|passphrase|pin){_ASSIGNMENT}|passw(?:or)?d{_ASSIGNMENT}(?!{_VALUE_CHAR}{{6,}}+(?![^\s"';,])))"""
        r"""[^\s"';,]{3,}+""",
        weak=True,
        hint="[:=]",
    ),
    CredentialPattern(
        "opaque",
        SECRET,
        r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_-]{32,128}+={0,2}+(?![A-Za-z0-9+/_-])",
        weak=True,
        accept="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        hint="[0-9]",
    ),
    CredentialPattern(
        "userinfo", SECRET, r"(?<=://)[^\s:/@]*+:[^\s/@]++(?=@)", weak=True, hint="://"
    ),
    CredentialPattern(
        "endpoint",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:[a-z+]{{2,16}}+://(?:[^\s/@]++@)?|(?:host|hostname|server){_ASSIGNMENT}(?![a-z]++://)){_ADDRESS}",
        weak=True,
        hint="[:=]",
    ),
)

CREDENTIAL_PATTERNS = STRONG_PATTERNS + WEAK_PATTERNS


def _match_pattern(text: Column, part: CredentialPattern, precedence: int) -> Column:
    def described(match: Column) -> Column:
        return F.struct(
            match["start"].alias("start"),
            F.lit(precedence).alias("precedence"),
            match["end"].alias("end"),
            F.lit(part.kind).alias("kind"),
            F.lit(part.role).alias("role"),
            F.lit(part.weak).alias("weak"),
        )

    accepted = F.filter(
        find_matches(text, part.pattern, part.hint),
        lambda match: match["value"].rlike(part.accept),
    )
    return F.transform(accepted, described)


def _match_patterns(
    text: Column, parts: Sequence[CredentialPattern], *, weak: bool
) -> Column:
    return F.concat(
        F.array(),
        *(
            _match_pattern(text, part, i)
            for i, part in enumerate(parts)
            if part.weak == weak
        ),
    )


def _find_scoped_spans(
    docs: DataFrame, parts: Sequence[CredentialPattern]
) -> DataFrame:
    """``key``, ``scope`` and ``span`` of every part in the distinct texts that have a weak candidate."""
    text = F.col("text")
    others = F.concat(
        _match_patterns(text, parts, weak=False),
        _match_pattern(text, CredentialPattern("", "", SCOPE_DELIMITER_PATTERN), -1),
    )
    marks = let(
        _match_patterns(text, parts, weak=True),
        lambda weak: F.when(F.size(weak) > 0, F.concat(weak, others)),
    )
    found = (
        docs.select(text_key().alias("key"), "text")
        .select("key", F.explode(marks).alias("span"))
        .distinct()
    )
    is_break = F.col("span.precedence") < 0
    scope = F.count_if(is_break).over(Window.partitionBy("key").orderBy("span.start"))
    return found.withColumn("scope", scope).filter(~is_break)


def _find_linked_candidates(parts: DataFrame, reach: int) -> DataFrame:
    """The weak parts with a complementary part at most ``reach`` away: a secret and either other role.

    The interval join is an equi-join on cells of ``reach`` code points. A widened candidate is longer than
    a cell, so it meets one of a cell's parts exactly if it meets their hull. Hence each cell needs one row
    per side, and no pairs of parts are formed.
    """
    start = F.col("span.start")
    end = F.col("span.end")
    is_secret = F.col("span.role") == SECRET

    def cells(margin: int) -> Column:
        return F.explode(
            F.sequence(
                F.floor((start - margin) / reach), F.floor((end + margin) / reach)
            )
        )

    hulls = (
        parts.withColumn("cell", cells(0))
        .groupBy("key", "scope", "cell", (~is_secret).alias("for_secret"))
        .agg(F.min(start).alias("hull_start"), F.max(end).alias("hull_end"))
    )
    candidates = (
        parts.filter("span.weak")
        .withColumn("cell", cells(reach))
        .withColumn("for_secret", is_secret)
    )
    near = (F.col("hull_start") <= end + reach) & (F.col("hull_end") >= start - reach)
    return (
        candidates.join(hulls, ["key", "scope", "cell", "for_secret"])
        .filter(near)
        .select("key", "span")
        .distinct()
    )


def find_secrets(
    docs: DataFrame,
    parts: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    reach: int = MAX_LINK_DISTANCE,
    output: str = "spans",
) -> DataFrame:
    """Add ``output``: the strong and the linked weak spans of ``text``, by start, then in the order of ``parts``.

    A span has ``start``, ``precedence``, ``end``, ``kind``, ``role`` and ``weak``; spans of different kinds
    may overlap. Null and empty texts have none, and texts of any length are read whole. The result depends
    on the text alone, so repeated rows and rows without an id each get theirs, and copies are linked only
    once. An empty table stays empty. An input column named ``output`` is replaced.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    key = temp_column_name()
    linked = temp_column_name()
    links = _find_linked_candidates(stage(_find_scoped_spans(docs, parts)), reach)
    by_text = links.groupBy(F.col("key").alias(key)).agg(
        F.collect_list("span").alias(linked)
    )
    joined = join_lookup(docs.withColumn(key, text_key()), by_text, [key], "left")
    spans = F.concat(
        _match_patterns(F.col("text"), parts, weak=False), F.coalesce(linked, F.array())
    )
    return joined.withColumn(output, F.sort_array(spans)).drop(key, linked)


def redact_secrets(
    docs: DataFrame,
    parts: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    reach: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Replace the secrets in ``text`` with marks such as ``[ACCESS]``. A null text stays null."""
    spans = temp_column_name()
    return (
        find_secrets(docs, parts, reach, spans)
        .withColumn("text", redact(F.col("text"), F.col(spans)))
        .drop(spans)
    )
