"""URL filter: editorial rules first, association rules mined from labelled URLs for the rest.

FP-growth finds combinations of URL tokens that occur often together with a block label. Rules of
enough confidence and support are kept unless a smaller combination already says the same. An
inverted index from each rule's rarest token finds the rules that a URL can fulfil.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinspark.llm.arrow_text import id_and

BLOCK, ALLOW = "block", "allow"

# The item that stands for the label among a URL's tokens; no token has a space.
LABEL = "label block"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Host names that hold one of these words are labelled as unwanted when rules are mined.
UNWANTED_WORDS = ("adult", "ads", "bets", "casino", "pills", "porn", "spam", "warez", "xxx")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host after the first ``://`` and the path behind it; both empty if there is none."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, like ``example.com/de/``, whose host and subdomains and path beginning fit."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        fitting.append(F.when(((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest)), F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct words of host and path; numbers are left out."""
    words = F.split(F.concat_ws(".", host, F.translate(path, UPPER, LOWER)), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(words, lambda w: w.rlike(r"\p{L}")))


def companions(baskets: DataFrame, least: float) -> list[str]:
    """Words that occur in exactly the same URLs as another, smaller word, and in ``least`` or more.

    n words that always come together would make 2**n frequent combinations, which all say the same.
    At most the words of a URL divided by the least share of URLs are frequent, so the list is short.
    """
    url = F.xxhash64(F.array_sort("tokens")).cast("decimal(20,0)")
    places = baskets.select(F.explode("tokens").alias("word"), url.alias("url")).groupBy("word").agg(F.count("*").alias("n"), F.sum("url").alias("urls"))
    together = places.where(F.col("n") >= least).groupBy("n", "urls").agg(F.array_sort(F.collect_list("word")).alias("words")).where(F.size("words") > 1)
    return [word for row in together.collect() for word in row.words[1:]]


def mine_rules(labelled: DataFrame, min_support: float = 0.001, min_confidence: float = 0.9) -> list[tuple[str, ...]]:
    """Token combinations that mean ``block``, from ``tokens`` and the boolean ``bad``.

    Support is the share of labelled URLs with both the tokens and the label, so at most
    1 / ``min_support`` combinations of each URL shape can be frequent. Of words that always come
    together one stands for all. A combination is dropped when a part of it is a rule too.
    """
    if not labelled.where("bad").take(1):
        return []
    filled = labelled.where(F.size("tokens") > 0)
    spare = companions(filled, min_support * filled.count())
    tokens = F.filter("tokens", lambda word: ~word.isin(spare)) if spare else F.col("tokens")
    baskets = filled.select(F.when(F.col("bad"), F.array_append(tokens, F.lit(LABEL))).otherwise(tokens).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0] == LABEL).select("antecedent").collect()
    kept: list[frozenset[str]] = []
    for rule in sorted((frozenset(r[0]) for r in rules), key=lambda r: (len(r), sorted(r))):
        if not any(k <= rule for k in kept):
            kept.append(rule)
    return [tuple(sorted(k)) for k in kept]


def rule_index(rules: list[tuple[str, ...]]) -> dict[str, list[tuple[str, ...]]]:
    """Each rule under the token that the fewest rules have."""
    uses: dict[str, int] = {}
    for rule in rules:
        for token in rule:
            uses[token] = uses.get(token, 0) + 1
    index: dict[str, list[tuple[str, ...]]] = {}
    for rule in rules:
        index.setdefault(min(rule, key=lambda t: (uses[t], t)), []).append(rule)
    return index


def judge_urls(pages: DataFrame, rules: dict[str, str], unwanted: tuple[str, ...] = UNWANTED_WORDS, id_column: str = "page_id") -> DataFrame:
    """Allow or block every URL.

    Returns the id, ``host``, ``path``, the editorial ``rule`` that decides or null, the mined
    ``tokens_matched`` or null, and ``verdict``. Mining learns from the URLs that no editorial rule
    decides; hosts with an ``unwanted`` word are the bad examples. Null URLs and those without
    ``://`` have an empty host and path and are allowed. Repeated rows stay repeated.
    """
    host, path = host_and_path(F.coalesce(pages["url"], F.lit("")))
    parsed = pages.select(pages[id_column].alias("id"), host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules)).withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    bad = F.arrays_overlap(F.split("host", r"[^\p{L}\p{N}]+"), F.array(*map(F.lit, unwanted)))
    mined = mine_rules(parsed.where(F.col("rule").isNull()).select("tokens", bad.alias("bad")))
    shared = pages.sparkSession.sparkContext.broadcast(rule_index(mined))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for rows in batches:
            hits = []
            for tokens in rows.column("tokens").to_pylist():
                own = set(tokens)
                hits.append(next((" ".join(r) for t in tokens for r in index.get(t, ()) if own.issuperset(r)), None))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("id", "host", "path", "rule")), pa.array(hits, pa.string())], [id_column, "host", "path", "rule", "tokens_matched"])

    judged = parsed.mapInArrow(match, id_and(pages, id_column, "host string, path string, rule string, tokens_matched string"))
    by_rule = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")] if rules else F.lit(None).cast("string")
    return judged.withColumn("verdict", F.coalesce(F.when(F.col("rule").isNotNull(), by_rule), F.when(F.col("tokens_matched").isNotNull(), BLOCK).otherwise(ALLOW)))
