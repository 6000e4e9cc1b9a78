"""URL filter: listed rules first, then character Markov models, with DataFrame operations only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.llm.common import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Characters the models tell apart: letters, any digit, four marks, and one symbol for all others.
SYMBOLS = _LOWER + "0./-~"
ORDER = 3
# Weight of the next shorter context, in observed characters.
BACKOFF = 2.0


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for a null or one without ``://``."""
    column = F.coalesce(F.col(url), F.lit(""))
    host = F.translate(F.regexp_extract(column, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)
    return host, F.regexp_extract(column, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict; null where none fits.

    A rule ``host/path`` fits its host and all subdomains where the URL's path starts with the rule's.
    """
    longest = sorted(rules, key=len, reverse=True)
    fits = []
    for rule in longest:
        domain, slash, start = rule.partition("/")
        fits.append(((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(slash + start)))
    pick = lambda values: F.coalesce(*[F.when(fit, F.lit(v)) for fit, v in zip(fits, values)])
    return pick(longest), pick([rules[r] for r in longest])


def _grams(address: str) -> Column:
    """One number for each character: five bits for it and for each of the three before it."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(address), "[0-9]", "0"), r"[^a-z0./\-]", "~")
    symbols = F.transform(F.split(plain, ""), lambda c: F.instr(F.lit(SYMBOLS), c))
    padded = F.concat(F.array(*[F.lit(0)] * ORDER), symbols)
    code_at = lambda row, i: reduce(
        lambda code, back: code * 32 + F.get(row, i - back), range(ORDER - 1, -1, -1), F.get(row, i - ORDER))
    # The outer transform over one element makes the symbols once, not at every character.
    return F.transform(F.array(padded), lambda row: F.transform(
        F.sequence(F.lit(ORDER), F.size(row) - 1), lambda i: code_at(row, i)))[0]


def _log_ratio(counts: DataFrame) -> DataFrame:
    """``gram`` and ``ratio``: log-probability of its last character among accepted URLs less that among rejected ones.

    ``counts`` has ``gram`` and the counts ``allow`` and ``block``. Each context's
    estimate is blended with that of the context one character shorter, down to
    single characters and a uniform share, so unseen contexts fall back smoothly.
    """
    table = counts
    for verdict in ("allow", "block"):
        table = table.withColumn(f"p_{verdict}", F.lit(1 / 32))
    for context in range(ORDER + 1):
        own = F.col("gram") % 32 ** (context + 1)
        seen = counts.groupBy(own.alias("own")).agg(F.sum("allow").alias("n_allow"), F.sum("block").alias("n_block"))
        total = seen.groupBy(F.floor(F.col("own") / 32).alias("before")).agg(
            F.sum("n_allow").alias("all_allow"), F.sum("n_block").alias("all_block"))
        seen = seen.join(total, F.floor(F.col("own") / 32) == F.col("before")).drop("before")
        table = table.withColumn("own", own).join(seen, "own")
        for verdict in ("allow", "block"):
            table = table.withColumn(f"p_{verdict}", (F.col(f"n_{verdict}") + BACKOFF * F.col(f"p_{verdict}"))
                                     / (F.col(f"all_{verdict}") + BACKOFF))
        table = table.select("gram", "p_allow", "p_block")
    return table.select("gram", F.log(F.col("p_allow") / F.col("p_block")).alias("ratio"))


def _threshold(scored: DataFrame) -> float:
    """The score under which URLs are rejected: fewest errors on known verdicts, both classes weighing the same.

    It lies midway between the last score rejected and the next one seen.
    """
    bins = scored.groupBy(F.floor(F.col("score") * 100).alias("bin")).agg(
        F.count_if(F.col("known") == "allow").alias("allow"),
        F.count_if(F.col("known") == "block").alias("block"))
    # Scores are log-ratios of bounded size, so there are at most a few thousand bins.
    table = sorted((r["bin"], r["allow"], r["block"]) for r in bins.collect())
    allowed, blocked = sum(r[1] for r in table), sum(r[2] for r in table)
    if not allowed or not blocked:
        return 0.0
    best, cut, lost, caught = 1.0, 0.0, 0, 0
    for (number, allow, block), (following, *_) in zip(table, table[1:] + [(table[-1][0] + 2,)]):
        lost, caught = lost + allow, caught + block
        error = lost / allowed + 1 - caught / blocked
        if error < best:
            best, cut = error, (number + 1 + following) / 200
    return cut


def filter_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Verdict on every row's ``url``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest fitting rule
    decides. URLs that rules decide also teach two character models, one of
    accepted and one of rejected URLs. All others are judged by the difference of
    their log-likelihoods per character, against a threshold calibrated on a fifth
    of the ruled URLs that the models did not learn from.

    Null URLs and those without ``://`` have an empty host and path and score 0,
    which is no evidence, and are allowed. Repeated rows get equal verdicts; equal
    URLs are counted and scored once. Other columns are ignored.
    """
    host, path = url_parts()
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, known = rule_of(F.col("host"), F.col("path"), rules)
    rows = rows.withColumn("rule", rule).withColumn("known", known)
    address = F.regexp_extract("url", "(?s)^.*?://(.*)$", 1)
    rows = rows.withColumn("address", F.coalesce(address, F.lit("")))
    urls = rows.where("address <> ''").groupBy("address").agg(F.min("known").alias("known"))
    grams = stored(urls.withColumn("learn", F.col("known").isNotNull() & (F.pmod(F.xxhash64("address"), F.lit(5)) > 0))
                   .select("address", "known", "learn", F.explode(_grams("address")).alias("gram")), "url-grams")
    counts = stored(grams.groupBy("gram").agg(
        F.count_if(F.col("learn") & (F.col("known") == "allow")).alias("allow"),
        F.count_if(F.col("learn") & (F.col("known") == "block")).alias("block")), "url-gram-counts")
    # Four symbols of five bits: at most 2^20 rows, whatever the input.
    ratios = F.broadcast(stored(_log_ratio(counts), "url-gram-ratios"))
    scored = stored(grams.join(ratios, "gram").groupBy("address", "known", "learn").agg(
        F.avg("ratio").alias("score")), "url-scores")
    cut = _threshold(scored.where("known is not null and not learn"))
    judged = rows.join(scored.select("address", "score"), "address", "left")
    learned = F.when(F.col("score") < cut, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("known", learned).alias("verdict"),
                         F.coalesce("score", F.lit(0.0)).alias("score"))
