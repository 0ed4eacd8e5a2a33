"""URL verdicts from host and path: explicit rules first, else a classifier on character n-grams.

Built-in functions and Spark's own machine-learning library do all the work; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.storage import new_folder

#: Host and path prefixes with their verdict. A rule fits its host and all subdomains; the longest one wins.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

#: Names of sites to block and to allow, from which the labelled URL table is made.
UNWANTED = (
    "casino casinos casino-online lucky-casino casino-slots poker poker-win slots jackpot roulette bet bets free-bet "
    "sports-bets betting win-big pills pill cheap-pill diet-pills pharmacy-cheap viagra adult adults adult-video "
    "adult-chat xxx porn sex-cams escort spam spammer link-farm farm-links seo-spam ads ad-server ad-track adserver "
    "tracker track-click click-track popup-ads payday-loans replica-watches free-money cheap-meds warez"
).split()
WANTED = (
    "weather library museum university school news daily-news garden recipes cooking history science physics biology "
    "travel hotels maps city-guide council hospital health teacher students research journal archive books reader "
    "music concert theatre football tennis cycling bakery coffee farmer forest river mountain railway station "
    "software python database forum wiki encyclopedia dictionary language grammar thesis thrift other there northern "
    "heritage thousand nation station mention region standard handmade winter window adventure address tradition"
).split()


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``url`` and ``label`` (1 to block) of a small table of example sites, with the same paths for both labels."""
    sites = spark.createDataFrame([(x, 1.0) for x in UNWANTED] + [(x, 0.0) for x in WANTED], "site string, label double")
    ends = F.explode(F.array(*map(F.lit, ("com/en/17", "org/fr/204.html", "net/de/9", "org/es/3381/", "com/"))))
    sites = sites.withColumn("end", ends)
    return sites.select(F.concat(F.lit("https://www."), "site", F.lit(".example."), "end").alias("url"), "label")


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for NULL and for a URL without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(rules=RULES) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, as ``rule`` and ``verdict``; NULL if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        site, slash, rest = rule.partition("/")
        fits = (F.concat(F.lit("."), "host").endswith(f".{site}")) & F.col("path").startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def n_grams(text: Column, sizes: tuple[int, ...] = (3, 4, 5)) -> Column:
    """All character n-grams of a string."""

    def of_size(letters: Column, n: int) -> Column:
        starts = F.sequence(F.lit(0), F.size(letters) - n)
        grams = F.transform(starts, lambda i: F.concat(*(F.get(letters, i + k) for k in range(n))))
        return F.when(F.size(letters) >= n, grams).otherwise(F.array().cast("array<string>"))

    letters = F.array(F.filter(F.split(text, ""), lambda c: c != ""))
    return F.get(F.transform(letters, lambda x: F.concat(*(of_size(x, n) for n in sizes))), F.lit(0))


def grams(urls: DataFrame) -> DataFrame:
    """``grams``: the n-grams of the host, marked at its dots, and those of the path, marked as such."""
    of_host = n_grams(F.concat(F.lit("."), "host", F.lit(".")))
    of_path = F.transform(n_grams(F.col("path")), lambda g: F.concat(F.lit("path "), g))
    return urls.withColumn("grams", F.concat(of_host, of_path))


def judge_urls(
    urls: DataFrame, labelled: DataFrame, id_col: str = "page_id", url_col: str = "url", rules=RULES, buckets: int = 1 << 16
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_chance`` of every URL.

    ``labelled`` (``url``, ``label`` 1 to block) trains a logistic regression on hashed n-grams. A URL that fits
    a rule gets the rule's verdict, another is blocked if its chance is over one half. NULL and malformed URLs
    have an empty host and path and are judged like others.
    """

    def parts(df: DataFrame, column: str, *more: Column) -> DataFrame:
        return grams(df.select(host(F.col(column)).alias("host"), path(F.col(column)).alias("path"), *more))

    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=buckets, binary=True)
    trainer = LogisticRegression(regParam=0.01, maxIter=50, standardization=False)
    stored_at = new_folder(urls.sparkSession, "url-model")
    trainer.fit(hashing.transform(parts(labelled, "url", F.col("label")))).save(stored_at)
    # Read back, it has no summary of its training, which refers to the session and so can't always go to tasks.
    model = LogisticRegressionModel.load(stored_at)
    judged = model.transform(hashing.transform(parts(urls, url_col, F.col(id_col).alias("page_id"))))
    chance = F.get(vector_to_array("probability"), F.lit(1))
    judged = judged.select("page_id", "host", "path", rule_for(rules).alias("found"), chance.alias("block_chance"))
    own = F.when(F.col("block_chance") > 0.5, "block").otherwise("allow")
    verdict = F.coalesce("found.verdict", own)
    return judged.select("page_id", "host", "path", "found.rule", verdict.alias("verdict"), "block_chance")


def run_url_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is to be crawled or blocked, and why."""
    return judge_urls(spark.read.parquet(f"{source_dir}/pages.parquet"), labelled_urls(spark))
