"""Secret scans with a trigram index, in DataFrame expressions only.

A text can match a rule only if it holds certain trigrams.  They are derived from the rule's
pattern as a Boolean query: any of several literals, each of them all of its trigrams.  The
index lists, for every trigram of the texts, the documents that hold it; the lists answer the
queries, and only the documents found are matched against the pattern.  A rule without a
mandatory trigram reads every text.  An index that was kept answers rules written later, too.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from re import _constants as _op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import rows_with_ids
from marketlens.session import new_work_dir, reliable_checkpoint

MOST_LITERALS = 64
SPANS = "array<struct<start:int,kind:string,end:int>>"


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its pattern, the group that holds it, and that group's least length."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    any_case: bool = False

    def trigram_query(self) -> frozenset[frozenset[str]] | None:
        """Sets of lower-case trigrams, one of which a matching text holds; None without any."""
        literals = _literals(_parser.parse(self.pattern))
        if literals is None or any(len(x) < 3 for x in literals):
            return None
        return frozenset(frozenset(x[i : i + 3].lower() for i in range(len(x) - 2)) for x in literals)


# Secrets without a maker's mark.
GENERAL_RULES = (
    SecretRule("assign", r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
               group=2, least=6, any_case=True),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20),
    SecretRule("hex", r"[0-9a-f]+", least=24),
)
# Published formats of keys and tokens, each with a mark of its own.
MARKED_RULES = (
    SecretRule("private_key", r"-----BEGIN(?: [A-Z0-9]+){0,3} PRIVATE KEY-----"
                              r"(?:[A-Za-z0-9+/=\r\n]+-----END[A-Z0-9 ]+-----)?"),
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    SecretRule("url_login", r"://[^\x00-\x20/:@]+:[^\x00-\x20/@]+@"),
)
SECRET_RULES = GENERAL_RULES + MARKED_RULES


def _literals(parsed) -> set[str] | None:
    """The best set of literals of which every match holds one; None if there is none."""
    best: set[str] | None = None
    runs: set[str] = {""}

    def better(a, b):
        if a is None or b is None:
            return a or b
        return max(a, b, key=lambda s: (min(map(len, s)), -len(s)))

    for kind, value in parsed:
        exact = _exact(kind, value)
        if exact is not None and len(runs) * len(exact) <= MOST_LITERALS:
            runs = {a + b for a in runs for b in exact}
            continue
        best = better(best, runs)
        runs = {""}
        inner = None
        if kind is _op.SUBPATTERN:
            inner = _literals(value[-1])
        elif kind is _op.MAX_REPEAT and value[0] > 0:
            inner = _literals(value[2])
        elif kind is _op.BRANCH:
            parts = [_literals(p) for p in value[1]]
            inner = None if None in parts else set().union(*parts)
        best = better(best, inner)
    best = better(best, runs)
    return best if best and min(map(len, best)) else None


def _exact(kind, value) -> set[str] | None:
    """All strings that one element of a pattern can match, if they are few."""
    if kind is _op.LITERAL:
        return {chr(value)}
    if kind is _op.IN and all(k is _op.LITERAL for k, _ in value):
        return {chr(c) for _, c in value}
    if kind is _op.SUBPATTERN:
        return _all(value[-1])
    if kind is _op.BRANCH:
        parts = [_all(p) for p in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is _op.MAX_REPEAT and value[:2] == (0, 1):
        once = _all(value[2])
        return None if once is None else once | {""}
    return None


def _all(parsed) -> set[str] | None:
    whole = {""}
    for kind, value in parsed:
        exact = _exact(kind, value)
        if exact is None or len(whole) * len(exact) > MOST_LITERALS:
            return None
        whole = {a + b for a in whole for b in exact}
    return whole


def _spans(text: Column, rule: SecretRule) -> Column:
    """Kind, start and end (code points) of a rule's matches, leftmost first.

    Splitting at the matches gives the text between them; the lengths of both add up to the
    positions.  Matches whose group is too short count as text between the others.
    """
    pattern = F.lit("(?i)" + rule.pattern if rule.any_case else rule.pattern)
    if rule.pattern.endswith("]+") and rule.group == 0 and rule.least > 1:
        # A greedy run at the end: asking for its least length finds the same matches faster.
        fixed = len(re.match(r"[A-Za-z0-9]*", rule.pattern)[0])
        pattern = F.lit(f"{rule.pattern[:-1]}{{{rule.least - fixed},}}")
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    value = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    between = F.split(text, pattern, -1)
    parts = F.zip_with(
        F.arrays_zip(found.alias("found"), value.alias("value")), F.slice(between, 1, F.size(found)),
        lambda m, gap: F.struct(F.length(gap).alias("gap"), F.length(m["found"]).alias("n"),
                                (F.length(m["value"]) >= rule.least).alias("ok")),
    )
    none = F.array().cast("array<struct<start:int,end:int,ok:boolean>>")
    placed = F.aggregate(
        parts, F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda done, m: F.struct(
            (done["at"] + m["gap"] + m["n"]).alias("at"),
            F.concat(done["spans"], F.array(F.struct(
                (done["at"] + m["gap"]).alias("start"), (done["at"] + m["gap"] + m["n"]).alias("end"), m["ok"].alias("ok"),
            ))).alias("spans"),
        ),
        lambda done: done["spans"],
    )
    kept = F.transform(
        F.filter(placed, lambda s: s["ok"]),
        lambda s: F.struct(s["start"].alias("start"), F.lit(rule.kind).alias("kind"), s["end"].alias("end")),
    )
    return F.when(F.regexp_like(text, pattern), kept).otherwise(F.array().cast(SPANS))


def write_trigram_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                        ordered: bool = True) -> None:
    """Write ``trigram, id``: every trigram of every text, in lower case, and who holds it.

    A trigram is three bytes of UTF-8, written as their CRC-32, which no other three bytes share.
    Each task writes the lists of its own documents, sorted by trigram, so no text is shuffled,
    a frequent trigram is spread like the documents, and a lookup reads little of each file.
    Rows without id are left out.

    Sorting holds many times a task's text in memory or on disk.  It pays for an index that is kept;
    one that many rules read once is read as a whole and need not be ``ordered``.
    """
    # As a variable of the outer function, a text is put in lower case once, not for each trigram.
    trigrams = F.transform(F.array(F.lower(text_col).cast("binary")), lambda text: F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.octet_length(text) - 2), lambda i: F.crc32(F.substring(text, i, 3)))))
    long_enough = docs.where(F.col(id_col).isNotNull() & (F.octet_length(F.lower(text_col)) > 2))
    postings = long_enough.select(F.explode(F.get(trigrams, F.lit(0))).alias("trigram"), F.col(id_col).alias("id"))
    if ordered:
        postings = postings.sortWithinPartitions("trigram")
    postings.write.parquet(path)


def _codes(trigrams: frozenset[str]) -> set[int]:
    """The trigrams as an index has them."""
    texts = [t.encode() for t in trigrams]
    return {zlib.crc32(text[i : i + 3]) for text in texts for i in range(len(text) - 2)}


def candidates(index: DataFrame, rules: list[SecretRule]) -> DataFrame:
    """``id, kinds``: the documents whose trigrams satisfy a rule's query."""
    queries = [(rule.kind, sorted(_codes(group))) for rule in rules for group in rule.trigram_query()]
    wanted = sorted({t for _, group in queries for t in group})
    held = index.where(F.col("trigram").isin(wanted)).groupBy("id").agg(F.collect_set("trigram").alias("held"))
    kinds = [
        F.when(F.size(F.array_except(F.array(*map(F.lit, group)).cast("array<long>"), "held")) == 0, F.lit(kind)) for kind, group in queries
    ]
    return held.select("id", F.array_distinct(F.array_compact(F.array(*kinds))).alias("kinds")).where(F.size("kinds") > 0)


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = SECRET_RULES,
                 id_col: str = "doc_id", text_col: str = "text", index: DataFrame | None = None) -> DataFrame:
    """``spans`` (array of start, kind, end) for every row, ordered by start, then by rule.

    Matches are leftmost and do not overlap within a rule; positions count code points, the
    end exclusive.  A NULL text has no spans.  Rows repeated under one id have equal spans
    if their texts are equal; a text under a repeated or NULL id is never mistaken for another,
    because results are matched by id and text hash, and rows without id are read in full.

    ``index`` is what ``write_trigram_index`` wrote for the same documents; without it, one is
    written to the shared folder.
    """
    indexed = [rule for rule in rules if rule.trigram_query()]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    named = rows.where("id IS NOT NULL")

    def scanned(part: DataFrame, by: list[SecretRule]) -> DataFrame:
        spans = F.concat(*[_spans(F.col("text"), rule) for rule in by]) if by else F.array().cast(SPANS)
        return part.select("id", F.xxhash64("text").alias("hash"), spans.alias("spans"))

    result = scanned(named, [rule for rule in rules if not rule.trigram_query()])
    if indexed:
        if index is None:
            path = new_work_dir(docs.sparkSession, "trigram-index")
            write_trigram_index(docs, path, id_col, text_col, ordered=False)
            index = docs.sparkSession.read.parquet(path)
        found = reliable_checkpoint(candidates(index, indexed))
        verified = [
            F.when(F.array_contains("kinds", rule.kind), _spans(F.col("text"), rule)).otherwise(F.array())
            for rule in indexed
        ]
        verified = (
            rows_with_ids(named, found, "id")
            .select("id", F.xxhash64("text").alias("hash"), F.concat(*verified).alias("more"))
            .where(F.size("more") > 0).dropDuplicates(["id", "hash"])
        )
        result = result.join(verified, ["id", "hash"], "left").select(
            "id", "hash", F.concat("spans", F.coalesce("more", F.array())).alias("spans")
        )
    result = result.union(scanned(rows.where("id IS NULL"), list(rules)))
    place = F.create_map(*[x for i, rule in enumerate(rules) for x in (F.lit(rule.kind), F.lit(i))])
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), place[s["kind"]].alias("place"), s["end"].alias("end"), s["kind"].alias("kind")
    )))
    return result.select(F.col("id").alias(id_col), F.transform(ordered, lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))).alias("spans"))
