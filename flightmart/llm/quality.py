"""Document quality scoring with hierarchical empirical Bayes, combining text evidence with a site-level prior.

1. Fit a classifier on a bounded sample of the labelled documents and compute the evidence for every text.
2. Each document casts a vote for its site: its label if it has one, otherwise a confidence-weighted prediction.
3. Aggregate votes by path and host. Shrink each host's rate of good documents toward the global rate, and each
   path's rate toward its host's. The shrinkage strength is estimated from the between-site variance at that level.
4. Multiply the path's prior odds by the text's likelihood ratio to get the document's posterior odds.

Strong text evidence dominates the score, ambiguous texts fall back to the site prior, and sites with few documents
fall back to the parent level. Texts are only shuffled if the site table is too large to broadcast.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm.tables import PAYLOAD, bounded_sample, payload_struct, store
from flightmart.llm.text_classifier import TextClassifier, text_features
from flightmart.llm.urls import url_host, url_path
from flightmart.operators.joins import find_hot_keys, lookup_join
from flightmart.sources.scratch import release

MAX_TRAINING_ROWS = 50_000
# Bounds on each level's prior weight, as a pseudo-count of documents.
MIN_PRIOR_WEIGHT, MAX_PRIOR_WEIGHT = 2.0, 1000.0

SITE_KEYS = ("host", "path")
Site = tuple[Column | str, Column | str]


def extract_site(url: Column | str) -> Site:
    """Return a URL's host and the first directory of its path."""
    return url_host(url), F.regexp_extract(url_path(url), "^/[^/]*/", 0)


def quality_scores(
    documents: DataFrame,
    labels: DataFrame,
    site: Site,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (probability of being good), ``keep`` flag and score components.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). ``site`` specifies the host and path columns.
    The classifier is fitted on a sample of at most ``max_training_rows`` rows; site rates use all documents.

    Texts that are null or have no words score 0. ``threshold`` is inclusive. A null host or path is treated as a
    regular site. Duplicate rows get the same score and each casts a vote. Label rows containing nulls are ignored,
    and multiple labels for one id are averaged. With no labels, every text with words scores 0.5. Extra columns are
    ignored, and empty input returns an empty result.
    """
    features = store(_extract_features(documents, site))
    scored = _fit(features, labels, max_training_rows).score(features)
    keep = (F.col("score") >= threshold).alias("keep")
    return scored.select(
        "doc_id", "score", keep, "text_evidence", *SITE_KEYS, "host_rate", "path_rate"
    )


def filter_quality_documents(
    documents: DataFrame,
    labels: DataFrame,
    site: Site,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return the rows that ``quality_scores`` flags as ``keep``, preserving all input columns regardless of name.

    Text features are recomputed map-side, which is cheaper than shuffling the texts to join them with their scores.
    """
    features = store(_extract_features(documents, site))
    model = _fit(features, labels, max_training_rows)
    release(features)
    scored = model.score(_extract_features(documents, site, payload_struct(documents)))
    return scored.filter(F.col("score") >= threshold).select(f"{PAYLOAD}.*")


def _extract_features(
    documents: DataFrame, site: Site, *extra_cols: Column
) -> DataFrame:
    site_cols = [
        F.concat_ws("", column).alias(name) for name, column in zip(SITE_KEYS, site)
    ]
    return documents.select(
        "doc_id", *site_cols, text_features("text").alias("features"), *extra_cols
    )


@dataclass(frozen=True)
class _QualityModel:
    classifier: TextClassifier
    sites: DataFrame

    def score(self, features: DataFrame) -> DataFrame:
        hot_keys = find_hot_keys(self.sites, SITE_KEYS, counted="documents")
        joined = lookup_join(
            features,
            self.sites,
            SITE_KEYS,
            spread_by=["doc_id", "features"],
            hot=hot_keys,
        )
        posterior = _bayes_update(F.col("path_rate"), F.col("text_evidence"))
        return joined.withColumn(
            "text_evidence", self.classifier.evidence("features")
        ).withColumn("score", F.when(_has_words(), posterior).otherwise(0.0))


def _has_words() -> Column:
    return F.col("features")[0] > 0


def _bayes_update(prior: Column, evidence: Column) -> Column:
    """Return the posterior probability, given ``evidence`` as a log likelihood ratio."""
    return prior / (prior + (1 - prior) * F.exp(-evidence))


def _fit(
    features: DataFrame, labels: DataFrame, max_training_rows: int
) -> _QualityModel:
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    examples = store(
        lookup_join(
            features.filter(_has_words()), mean_labels, "doc_id", spread_by=["features"]
        )
    )
    labelled = examples.filter(F.isnotnull("label"))
    sample = (
        bounded_sample(labelled, max_training_rows, "doc_id", "features")
        .select("features", "label")
        .toArrow()
    )
    classifier = TextClassifier.fit(
        sample["features"].combine_chunks(), sample["label"].to_numpy()
    )
    sites = _site_rates(
        store(_aggregate_votes_by_path(examples, classifier)), classifier.base_rate
    )
    release(examples)
    return _QualityModel(classifier, sites)


def _aggregate_votes_by_path(
    examples: DataFrame, classifier: TextClassifier
) -> DataFrame:
    """Sum votes per path, weighted by the shift from the base rate toward certainty (label: 1, no evidence: 0)."""
    prior = F.lit(classifier.base_rate)
    posterior = F.coalesce(
        "label", _bayes_update(prior, classifier.evidence("features"))
    )
    shifts = examples.select(*SITE_KEYS, (posterior - prior).alias("shift"))
    good = F.greatest("shift", F.lit(0)) / (1 - prior)
    bad = F.greatest(-F.col("shift"), F.lit(0)) / prior
    return shifts.groupBy(*SITE_KEYS).agg(
        F.sum(good).alias("good"),
        F.sum(good + bad).alias("votes"),
        F.count("*").alias("documents"),
    )


def _site_rates(path_votes: DataFrame, base_rate: float) -> DataFrame:
    good, votes = path_votes.agg(
        F.zeroifnull(F.sum("good")), F.zeroifnull(F.sum("votes"))
    ).first()
    global_rate = (good + MIN_PRIOR_WEIGHT * base_rate) / (votes + MIN_PRIOR_WEIGHT)
    host_votes = path_votes.groupBy("host").agg(
        F.sum("good").alias("good"), F.sum("votes").alias("votes")
    )
    host_rates = host_votes.select(
        "host", _posterior_mean_rate(host_votes, F.lit(global_rate)).alias("host_rate")
    )
    joined = lookup_join(path_votes, host_rates, "host", spread_by=["path"])
    path_rate = _posterior_mean_rate(joined, F.col("host_rate"))
    return store(
        joined.select(
            *SITE_KEYS, "documents", "host_rate", path_rate.alias("path_rate")
        )
    )


def _posterior_mean_rate(sites: DataFrame, prior: Column) -> Column:
    """Return the beta-binomial posterior mean, estimating the prior weight from overdispersion across sites."""
    good, votes = F.col("good"), F.col("votes")
    excess_var = (good / votes - prior) ** 2 / (prior * (1 - prior)) - 1 / votes
    correlation = (
        sites.filter(votes > 1)
        .agg(F.try_divide(F.sum(excess_var), F.sum(1 - 1 / votes)))
        .first()[0]
        or 0.0
    )
    prior_weight = 1 / correlation - 1 if correlation > 0 else MAX_PRIOR_WEIGHT
    prior_weight = min(max(prior_weight, MIN_PRIOR_WEIGHT), MAX_PRIOR_WEIGHT)
    return (good + prior_weight * prior) / (votes + prior_weight)
