"""A quality classifier that knows where a document comes from.

Evidence comes from three levels. A logistic regression on what is measured in the text gives
each document a probability of being good. The documents of a site, and of a section of it,
give rates of good documents by grouped sums; a section's rate is shrunk toward its site's, and
the site's toward the global one, the more the fewer documents there are (empirical Bayes with
beta priors, whose strength is fitted to how much the groups differ). The final odds are the
document's, times the odds of its section's other documents over the global odds.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskfall.llm.quality_rules import measurements
from duskfall.llm.storage import durable

LEAST_POSTERIOR = 0.5
FEW_SECTIONS = 200_000
# What the regression sees of the measurements: rates, so that length alone decides nothing.
FEATURES = (
    "n_symbols / (n_words + 1)",
    "n_repeat_words / (n_words + 1)",
    "n_dup_lines / (n_lines + 1)",
    "n_upper / (word_chars + 1)",
    "word_chars / (n_words + 1) / 10",
    "least(n_words, 50) / 50",
)


def _features(measured: str) -> Column:
    names = "n_symbols n_repeat_words n_dup_lines n_upper word_chars n_lines n_words".split()
    columns = []
    for feature in FEATURES:
        for name in names:
            feature = feature.replace(name, f"{measured}.{name}")
        columns.append(F.expr(f"cast({feature} AS double)"))
    return F.array(*columns)


def _clipped(share: Column) -> Column:
    return F.least(F.greatest(share, F.lit(1e-4)), F.lit(1 - 1e-4))


def _logit(share: Column) -> Column:
    return F.log(_clipped(share) / (1 - _clipped(share)))


def train(measured: DataFrame, labels: DataFrame) -> list[float]:
    """Weights of the features and the intercept, fitted to all labelled documents; all zero
    if the labels are not of both kinds. Conflicting labels of a document count as bad."""
    truth = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("good"))
    rows = measured.join(truth.withColumnRenamed("doc_id", "id"), "id").select(
        array_to_vector("features").alias("features"), F.col("good").cast("double").alias("label"))
    rows = durable(rows)
    if rows.select("label").distinct().count() < 2:
        return [0.0] * (len(FEATURES) + 1)
    model = LogisticRegression(regParam=1e-4, maxIter=30).fit(rows)
    return [*map(float, model.coefficients), float(model.intercept)]


def text_probability(features: Column, weights: list[float]) -> Column:
    total = F.lit(weights[-1])
    for k, weight in enumerate(weights[:-1]):
        total = total + features[k] * weight
    return 1 / (1 + F.exp(-total))


def _strength(groups: DataFrame, prior: Column) -> float:
    """How many documents a prior weighs, fitted to the spread of the groups' rates around it:
    many if they hardly differ, few if they do."""
    rate = F.col("good") / F.col("n")
    row = groups.withColumn("prior", prior).agg(
        F.sum("n").alias("n"), F.count("*").alias("groups"),
        F.sum(F.col("n") * (rate - F.col("prior")) ** 2).alias("spread"),
        F.sum(F.col("n") * F.col("prior") * (1 - F.col("prior"))).alias("binomial")).first()
    if not row["n"]:
        return 1.0
    within = row["binomial"] / row["n"]
    between = max((row["spread"] - row["groups"] * within) / row["n"], 1e-6)
    return min(max(within / between - 1, 1.0), 1e4)


def _shrunk(good: Column, n: Column, prior: Column, strength: Column) -> Column:
    return (good + strength * prior) / (n + strength)


def section_rates(scored: DataFrame) -> tuple[float, DataFrame]:
    """The global rate of good documents, and for every section the posterior rates of its site and
    itself with the counts behind them, for rows of ``site``, ``section`` and ``probability``.
    Null is a site or section like any other."""
    sections = durable(scored.groupBy("site", "section").agg(
        F.count("*").alias("n"), F.sum("probability").alias("good")))
    total = sections.agg(F.sum("good"), F.sum("n")).first()
    base = total[0] / total[1] if total[1] else 0.5
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    sites = sites.select(F.col("site").alias("of"), F.col("n").alias("site_n"),
                         F.col("good").alias("site_good"),
                         F.lit(_strength(sites, F.lit(base))).alias("site_strength"))
    both = durable(sections.join(sites, F.col("site").eqNullSafe(F.col("of"))).drop("of")
                   .withColumn("site_rate", _shrunk(F.col("site_good"), F.col("site_n"),
                                                    F.lit(base), F.col("site_strength"))))
    return base, both.withColumn(
        "section_strength", F.lit(_strength(both, F.col("site_rate")))).withColumn(
        "section_rate", _shrunk(F.col("good"), F.col("n"), F.col("site_rate"),
                                F.col("section_strength")))


def with_posterior(rows: DataFrame, base: float, rates: DataFrame) -> DataFrame:
    """``rows`` with their section's rates and ``posterior``: the odds of a document's text, times
    those of the other documents of its section over the global odds. Its own text is left out
    of the rates, so that it counts once."""
    few = rates.limit(FEW_SECTIONS + 1).count() <= FEW_SECTIONS
    right = rates.withColumnsRenamed({"site": "of_site", "section": "of_section"})
    joined = rows.join(F.broadcast(right) if few else right,
                       F.col("site").eqNullSafe(F.col("of_site"))
                       & F.col("section").eqNullSafe(F.col("of_section")), "left")
    own = F.col("probability")
    site = _shrunk(F.col("site_good") - own, F.col("site_n") - 1, F.lit(base),
                   F.col("site_strength"))
    section = _shrunk(F.col("good") - own, F.col("n") - 1, site, F.col("section_strength"))
    log_odds = _logit(own) + _logit(section) - _logit(F.lit(base))
    return joined.withColumn("posterior", 1 / (1 + F.exp(-log_odds))).drop(
        "of_site", "of_section", "n", "good", "site_n", "site_good", "site_strength",
        "section_strength")


def _located(docs: DataFrame, site_col: str, section_col: str, text_col: str) -> list[Column]:
    return [F.col(site_col).alias("site"), F.col(section_col).alias("section"),
            measurements(F.col(text_col)).alias("measured")]


def score(docs: DataFrame, labels: DataFrame, least: float = LEAST_POSTERIOR,
          id_col: str = "doc_id", site_col: str = "source", section_col: str = "lang",
          text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``probability`` (by its text alone), ``site_rate``,
    ``section_rate``, ``posterior`` and ``kept`` (posterior of at least ``least``).

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad) of some documents. Null texts are
    scored as empty ones; repeated rows give repeated rows. Other columns may have any names.
    """
    measured, weights = _fitted(docs, labels, id_col, site_col, section_col, text_col)
    scored = measured.withColumn("probability", text_probability(F.col("features"), weights))
    return with_posterior(scored, *section_rates(scored)).select(
        F.col("id").alias(id_col), "probability", "site_rate", "section_rate", "posterior",
        (F.col("posterior") >= least).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = LEAST_POSTERIOR,
              id_col: str = "doc_id", site_col: str = "source", section_col: str = "lang",
              text_col: str = "text") -> DataFrame:
    """The documents whose posterior is at least ``least``, with their columns as they were."""
    where = (site_col, section_col, text_col)
    measured, weights = _fitted(docs, labels, id_col, *where)
    base, rates = section_rates(
        measured.withColumn("probability", text_probability(F.col("features"), weights)))
    rows = docs.select(F.struct("*").alias("row"), *_located(docs, *where)).select(
        "row", "site", "section",
        text_probability(_features("measured"), weights).alias("probability"))
    return with_posterior(rows, base, rates).where(F.col("posterior") >= least).select("row.*")


def _fitted(docs: DataFrame, labels: DataFrame, id_col: str, *where: str):
    measured = durable(docs.select(F.col(id_col).alias("id"), *_located(docs, *where))
                       .select("id", "site", "section", _features("measured").alias("features")))
    return measured, train(measured, labels)
