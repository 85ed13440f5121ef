"""Mixing documents of several domains to target weights.

Most documents carry no domain label, and many belong to more than one domain.
A naive Bayes classifier, trained on the labelled ones, gives each document
a probability for every domain. Each document then gets a rate, how often it should
appear, so that the expected number of tokens in every domain meets its target.
Every domain has a price, which lowers the rates of its documents. The prices are
fitted by Newton steps; a step needs only a few sums per domain over all
documents, so the driver sees those sums and never a document.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tripscope.llm.frames import without
from tripscope.session import work_dir

TRAINING_ROWS = 20_000
FEATURES = 1 << 13
EVIDENCE_TOKENS = 20
STEPS = 40
CLOSE_ENOUGH = 1e-4
PRICE_PENALTY = 1e-6


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str], id_col: str = "doc_id", text_col: str = "text",
                      domain_col: str = "domain", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Add ``n_tokens``, the number of words, and ``posteriors``, the probability of each of ``domains``.

    ``labelled`` gives some ids a domain; at most ``training_rows`` of them are used, picked by a
    hash of the id. Words of a text are not independent, so a long text weighs as
    much as ``EVIDENCE_TOKENS`` words; its membership stays soft. A text without words, or null, is as likely
    in every domain as the training rows are, and so is every text if fewer than two domains have labels.
    """
    docs = without(docs, "n_tokens", "posteriors")
    words = F.filter(F.split(F.lower(F.coalesce(text_col, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashing = HashingTF(numFeatures=FEATURES, inputCol="mix_words", outputCol="mix_counts")
    labelled = labelled.where(F.col(domain_col).isin(domains) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("mix_id"), (F.array_position(F.array(*map(F.lit, domains)), F.col(domain_col)) - 1).cast("double").alias("mix_label"))
    picked = labelled.orderBy(F.xxhash64("mix_id"), "mix_id", "mix_label").limit(training_rows)
    texts = docs.select(F.col(id_col).alias("mix_id"), words.alias("mix_words")).join(F.broadcast(picked), "mix_id")
    sample = hashing.transform(texts).select("mix_label", "mix_counts").persist()
    counts = {int(r[0]): r[1] for r in sample.groupBy("mix_label").count().collect()}
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("mix_row"), words.alias("mix_words"))
    size = F.size("mix_words").cast("long").alias("n_tokens")
    if len(counts) < 2:
        even = F.array(*(F.lit(float(i in counts) if counts else 1 / len(domains)) for i in range(len(domains))))
        sample.unpersist()
        return packed.select("mix_row.*", size, even.alias("posteriors"))
    model = NaiveBayes(featuresCol="mix_counts", labelCol="mix_label", rawPredictionCol="mix_raw",
                       predictionCol="mix_best", probabilityCol="mix_share").fit(sample)
    sample.unpersist()
    raw = model.transform(hashing.transform(packed)).select("mix_row", size, vector_to_array("mix_raw").alias("raw"))
    classes, priors = model.numClasses, model.pi.toArray()
    calm = F.least(F.lit(1.0), EVIDENCE_TOKENS / F.greatest("n_tokens", F.lit(1)))
    fits = [(F.col("raw")[i] - float(priors[i])) * calm + float(priors[i]) if i in counts else F.lit(float("-inf")) for i in range(classes)]
    fits += [F.lit(float("-inf"))] * (len(domains) - classes)
    scored = raw.select("mix_row", "n_tokens", F.array(*fits).alias("fits")).withColumn("top", F.array_max("fits"))
    odds = scored.select("mix_row", "n_tokens", F.transform("fits", lambda f: F.exp(f - F.col("top"))).alias("odds"))
    total = F.aggregate("odds", F.lit(0.0), lambda a, b: a + b)
    return odds.withColumn("total", total).select("mix_row.*", "n_tokens", F.transform("odds", lambda o: o / F.col("total")).alias("posteriors"))


def needed_growth(docs: DataFrame, weights: list[float]) -> float:
    """How many times the present tokens are needed to give every domain its share of them while no document is dropped.

    It is 1 if the shares are right already, and if all documents are alike, since repeating some then changes no share.
    """
    parts, tokens = [F.col("posteriors")[i] for i in range(len(weights))], F.col("n_tokens").cast("double")
    total, varied, *sums = docs.where("n_tokens > 0").agg(
        F.sum(tokens), F.greatest(F.lit(0.0), *(F.max(p) - F.min(p) for p in parts)), *(F.sum(tokens * p) for p in parts)).first()
    if not total or varied < CLOSE_ENOUGH:
        return 1.0
    return max(1.0, *(s / total / (w / sum(weights)) for s, w in zip(sums, weights, strict=True) if w > 0))


def fit_rates(docs: DataFrame, weights: list[float], least_rate: float = 0.0, growth: float = 1.0) -> Column:
    """The rate of each document as an expression over ``posteriors``, for the frame they were fitted on.

    ``weights`` are the wanted shares of the domains in a total of ``growth`` times the tokens there are. No
    rate falls below ``least_rate``. Of all rates that meet the targets, these are the nearest to ``growth``, by
    squared distance. Targets out of reach are met as closely as possible; ``PRICE_PENALTY`` keeps the prices finite then.
    """
    n = len(weights)
    parts = [F.col("posteriors")[i] for i in range(n)]
    tokens, target = F.col("n_tokens").cast("double"), np.array(weights) / sum(weights) * growth

    def charge(prices: np.ndarray) -> Column:
        return sum((p * float(x) for p, x in zip(parts[1:], prices[1:], strict=True)), parts[0] * float(prices[0]))

    def rate(prices: np.ndarray) -> Column:
        return F.greatest(F.lit(float(least_rate)), growth - charge(prices))

    prices, step, lowest = np.zeros(n), np.zeros(n), np.inf
    for _ in range(STEPS):
        tried = prices + step
        rated = docs.withColumn("rate", rate(tried))
        free = tokens * (F.col("rate") > least_rate).cast("double")
        cost = (F.col("rate") - growth) * (F.col("rate") - growth) / 2 + F.col("rate") * charge(tried)
        total, spent, *sums = (x or 0.0 for x in rated.agg(
            F.sum(tokens), F.sum(tokens * cost), *(F.sum(tokens * p * F.col("rate")) for p in parts), *(F.sum(free * a * b) for a in parts for b in parts)).first())
        if not total:
            break
        # The best prices are at the minimum of this convex function; a step that leads uphill was too long.
        height = target @ tried + PRICE_PENALTY / 2 * tried @ tried - spent / total
        if height > lowest + 1e-12 * abs(lowest):
            step = step / 4
            continue
        prices, lowest = tried, height
        miss = np.array(sums[:n]) / total - target - PRICE_PENALTY * prices
        if np.abs(miss).sum() <= CLOSE_ENOUGH * growth:
            break
        step = np.linalg.solve(np.array(sums[n:]).reshape(n, n) / total + PRICE_PENALTY * np.eye(n), miss)
    return rate(prices)


def mix_domains(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], id_col: str = "doc_id", text_col: str = "text",
                domain_col: str = "domain", least_rate: float = 0.0, growth: float | None = 1.0) -> DataFrame:
    """Add ``n_tokens``, ``posteriors``, ``rate`` and ``copies`` to every row; columns of those names are replaced.

    ``weights`` maps each domain to its share of all tokens. ``copies`` is the rate rounded up or down by a
    hash of the id, so that on average it equals the rate. Without ``growth`` the total grows as far as needed
    to keep every document (see ``needed_growth``). An empty table stays empty. The posteriors are
    stored once in the session's shared folder, and every step reads only them.
    """
    docs = without(docs, "rate", "copies")
    path = work_dir(docs.sparkSession, "domain-posteriors")
    domain_posteriors(docs, labelled, list(weights), id_col, text_col, domain_col).write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    growth = needed_growth(stored, list(weights.values())) if growth is None else growth
    rate = fit_rates(stored, list(weights.values()), least_rate, growth)
    luck = F.pmod(F.xxhash64(id_col, F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return stored.withColumn("rate", rate).withColumn("copies", F.floor(F.col("rate") + luck).cast("int"))


def label_domains(labels: DataFrame) -> DataFrame:
    """Quality labels as domains: toxic documents, and good and poor ones among the rest."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor").alias("domain"))


def run_mix_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that 90% of all tokens are good, 8% poor and 2% toxic."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = label_domains(spark.read.parquet(f"{data_dir}/labels.parquet"))
    return mix_domains(docs, labels, {"good": 0.90, "poor": 0.08, "toxic": 0.02}).select("doc_id", "n_tokens", "posteriors", "rate", "copies")
