"""Secret scans: regex rules, narrowed by a trigram index before they run."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from cohortlens.llm.tables import read_documents, with_value


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what it looks like, and how long the group that counts must be."""
    kind: str
    pattern: str
    group: int
    least: int


BASE_RULES = (
    Rule("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
                   r"([A-Za-z0-9+/_.=-]+)", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # Shorter runs can't count, and prose is full of them.
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
# Kinds with fixed marks, which the index finds at almost no cost.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 1),
)
RULES = BASE_RULES + MORE_RULES
MOST_FORMS = 64


def trigram_query(pattern: str) -> list[set[str]] | None:
    """The trigrams that a match must hold: any one of the sets, with all of its members.

    Works on the lower-cased text. ``None`` means that some match needs no
    trigram at all, so the rule must read every text.
    """
    forms = [{run[i:i + 3] for run in form for i in range(len(run) - 2)}
             for form in _forms(regex_parser.parse(pattern))]
    if not all(forms):
        return None
    return [grams for i, grams in enumerate(forms)
            if not any(other < grams or other == grams and j < i for j, other in enumerate(forms))]


def _forms(parsed) -> set[tuple[str, ...]]:
    """The literal runs of each way to match; a gap between runs can hold anything."""
    forms = {("",)}
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            part = {(chr(value).lower(),)}
        elif name == "SUBPATTERN":
            part = _forms(value[3])
        elif name == "BRANCH":
            part = set().union(*map(_forms, value[1]))
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            part = _forms(value[2]) | {("",)}
        elif name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
            part = {(chr(char).lower(),) for _, char in value}
        else:
            part = {("", "")}
        if len(forms) * len(part) > MOST_FORMS:
            part = {("", "")}
        forms = {a[:-1] + (a[-1] + b[0],) + b[1:] for a, b in product(forms, part)}
    return forms


def trigram_postings(docs: DataFrame, grams: list[str]) -> DataFrame:
    """The inverted index of ``grams``: a row ``(gram, doc_id)`` where the text holds it."""
    held = with_value(F.lower("text"), lambda text: F.array_compact(F.array(
        *[F.when(text.contains(gram), F.lit(gram)) for gram in grams])))
    return docs.select(F.explode(held).alias("gram"), "doc_id")


def candidates(postings: DataFrame, queries: dict[str, list[set[str]]]) -> DataFrame:
    """Per document with any posting, a flag for each rule whose query its postings meet."""
    def met(query: list[set[str]]) -> Column:
        every = [reduce(Column.__and__, [F.bool_or(F.col("gram") == gram) for gram in sorted(grams)])
                 for grams in query]
        return reduce(Column.__or__, every)

    return postings.groupBy("doc_id").agg(*[met(query).alias(kind) for kind, query in queries.items()])


def _matches(rule: Rule, place: int) -> Column:
    """The rule's matches in a text, in order, each with the length of the gap before it."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all("text", pattern, F.lit(0))
    counts = F.regexp_extract_all("text", pattern, F.lit(rule.group)) if rule.group else found
    rows = F.arrays_zip(F.split("text", rule.pattern, -1).alias("gap"), found.alias("found"),
                        counts.alias("counts"))
    return F.transform(F.slice(rows, 1, F.size(found)), lambda row, i: F.struct(
        F.lit(place).alias("kind"), i.alias("nth"), F.char_length(row["gap"]).alias("gap"),
        F.char_length(row["found"]).alias("length"), F.char_length(row["counts"]).alias("counts")))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Every secret in every text: ``doc_id, spans``, one row per document.

    ``spans`` lists ``(start, kind, end)`` in code points, ``kind`` being the
    rule's place in ``rules``, ordered by start and kind. Matches of a rule are
    leftmost and don't overlap; those whose counting group is too short are
    left out. A rule with mandatory trigrams reads only the documents that the
    index names, the others read every text. Null texts are empty. A document
    without an id is read by every rule. Repeated rows stay repeated.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    narrowed = {kind: query for kind, query in queries.items() if query}
    if narrowed:
        grams = sorted(set().union(*(grams for query in narrowed.values() for grams in query)))
        texts = texts.join(candidates(trigram_postings(texts, grams), narrowed), "doc_id", "left")
    none = F.array().cast("array<struct<kind:int,nth:int,gap:int,length:int,counts:int>>")
    found = [F.when(F.coalesce(F.col(rule.kind), F.col("doc_id").isNull()), _matches(rule, i))
             .otherwise(none) if rule.kind in narrowed else _matches(rule, i)
             for i, rule in enumerate(rules)]
    # A window adds up the lengths, so a text with very many matches takes linear time.
    before = (Window.partitionBy("doc_id", "row", "kind").orderBy("nth")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    least = F.element_at(F.array(*[F.lit(rule.least) for rule in rules]), F.col("kind") + 1)
    span = F.when(F.col("counts") >= least,
                  F.struct((F.col("end") - F.col("length")).alias("start"), "kind", "end"))
    return (texts.select("doc_id", F.monotonically_increasing_id().alias("row"),
                         F.concat(*found).alias("found"))
            .select("doc_id", "row", F.explode_outer("found").alias("match"))
            .select("doc_id", "row", "match.*")
            .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before))
            .groupBy("doc_id", "row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
            .drop("row"))


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with each span of ``find_secrets`` replaced; a span inside another adds no mask."""
    nothing = F.array(F.lit(0).cast("long"))
    # reach[i] is where the text covered by the first i spans ends.
    reach = F.aggregate(spans, nothing, lambda ends, span: F.concat(
        ends, F.array(F.greatest(F.element_at(ends, -1), span["end"]))))

    def stretches(chars: Column) -> Column:
        return F.transform(F.arrays_zip(reach.alias("from"), spans.alias("span")), lambda x: F.when(
            x["span"].isNull(), F.slice(chars, x["from"].cast("int") + 1, F.size(chars)))
            .when(x["span"]["start"] < x["from"], F.array().cast("array<string>"))
            .otherwise(F.concat(F.slice(chars, x["from"].cast("int") + 1,
                                        (x["span"]["start"] - x["from"]).cast("int")),
                                F.array(F.lit(mask)))))

    clean = with_value(F.split(text, ""), lambda chars: F.array_join(F.flatten(stretches(chars)), ""))
    return F.when(F.size(spans) > 0, clean).otherwise(text)


def document_secrets(spark: SparkSession, table_folder: str) -> DataFrame:
    """Secrets in every document: counts of the three base kinds, and all spans as text."""
    kinds = F.array(*[F.lit(rule.kind) for rule in RULES])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(
            ":", F.element_at(kinds, span["kind"] + 1), span["start"], span["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda span: span["kind"] < len(BASE_RULES))
    return find_secrets(read_documents(spark, table_folder)).select(
        "doc_id", *[count(i).alias(f"n_{rule.kind}") for i, rule in enumerate(BASE_RULES)],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
