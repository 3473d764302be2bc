"""Naive Bayes with frequent two-word phrases beside single words."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verity.operators.features import FeatureParams, Vocabulary, assembler, feature_stages, fit_features, idf, tfidf_stages
from verity.operators.models import classifier, p_positive, variant
from verity.operators.phrases import phrases_stage, top_phrases
from verity.plans.articles import load_split_corpus
from verity.plans.sql_common import NAIVE_BAYES_CTES, STOP_WORDS_SQL, naive_bayes_prefix, vocab_ctes, with_corpus, words_sql
from verity.session import checkpoint_root, fresh_folder
from verity.sources.models import save_model


def train_with_phrases(
    spark: SparkSession, base_dir: str, vocab_size: int = 1000, phrases: int = 1000, out_dir: str | None = None
) -> DataFrame:
    """Held-out verdicts of text-only naive Bayes with phrases, beside those with words alone.

    Phrases are weighted as words are: occurrences times inverse document
    frequency.  ``out_dir`` (a new folder under the checkpoint root when not given)
    gets the table ``phrases`` and the saved model ``NaiveBayesPhrases``, which takes
    raw texts.  Without any phrase both models are the same.
    """
    checkpoint_root(spark)
    out_dir = out_dir or fresh_folder(spark, "train_with_phrases")
    corpus = load_split_corpus(spark, base_dir, materialize=True)
    train = corpus.where("is_train")
    fitted = fit_features(train, FeatureParams(text_vocab_size=vocab_size), ("text",), with_subject=False)
    fitted.require_both_classes()
    top_phrases(train, phrases).write.parquet(f"{out_dir}/phrases")
    found = spark.read.parquet(f"{out_dir}/phrases").orderBy(F.desc("g"), "term").collect()  # at most ``phrases`` rows

    fields, stages = ["text"], feature_stages(fitted, ("text",))
    if found:
        weights = [idf(fitted.train_rows, r.df) for r in found]
        vocabulary = Vocabulary([r.term for r in found], [r.cf for r in found], [r.df for r in found], weights)
        fields, stages = ["text", "phrase"], [*stages, phrases_stage(), *tfidf_stages("phrase", vocabulary)]
    featurizer = PipelineModel(stages=[*stages, assembler(fields, False)])
    rows = featurizer.transform(train).select("target", "text_tfidf", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with_phrases = classifier(variant("nb_simple"), fitted).fit(rows)
        words = classifier(variant("nb_simple"), fitted).setFeaturesCol("text_tfidf").setPredictionCol("words_prediction")
        words_only = words.setRawPredictionCol("").setProbabilityCol("").fit(rows)
    finally:
        rows.unpersist()
    model = PipelineModel(stages=[*featurizer.stages, with_phrases])
    save_model(model, f"{out_dir}/NaiveBayesPhrases")
    scored = words_only.transform(model.transform(corpus.where("not is_train")))
    return scored.select("id", "target", "prediction", p_positive().alias("p_positive"), "words_prediction")


_CELLS = (
    ("n", "a_n * b_n / total"),
    ("a_n - n", "a_n * (total - b_n) / total"),
    ("b_n - n", "(total - a_n) * b_n / total"),
    ("total - a_n - b_n + n", "(total - a_n) * (total - b_n) / total"),
)
_G = " + ".join(f"CASE WHEN {o} > 0 THEN ({o}) * ln(({o}) / ({e})) ELSE 0 END" for o, e in _CELLS)

_PHRASE_CTES = [
    f"tokens AS (SELECT id, is_train, {words_sql('text')} AS w FROM split)",
    """pairs AS (
  SELECT id, is_train, w[i] AS a, w[i + 1] AS b FROM (SELECT id, is_train, w, unnest(range(1, len(w))) AS i FROM tokens)
)""",
    "firsts AS (SELECT a, count(*)::DOUBLE AS a_n FROM pairs WHERE is_train GROUP BY a)",
    "seconds AS (SELECT b, count(*)::DOUBLE AS b_n FROM pairs WHERE is_train GROUP BY b)",
    f"""tables AS (
  SELECT a || ' ' || b AS term, n, df, a_n, b_n, (SELECT sum(a_n) FROM firsts) AS total
  FROM (SELECT a, b, count(*)::DOUBLE AS n, count(DISTINCT id) AS df FROM pairs WHERE is_train GROUP BY a, b)
  JOIN firsts USING (a) JOIN seconds USING (b)
  WHERE df >= 2 AND NOT list_contains({STOP_WORDS_SQL}, a) AND NOT list_contains({STOP_WORDS_SQL}, b)
)""",
    f"""phrases AS (
  SELECT row_number() OVER (ORDER BY g DESC, term) - 1 AS slot, term, ln((n_train.n + 1.0) / (df + 1.0)) AS idf
  FROM (SELECT term, df, round(2 * ({_G}), 6) AS g FROM tables WHERE n * total > a_n * b_n), n_train
  ORDER BY g DESC, term LIMIT 1000
)""",
    """feat AS (
  SELECT id, slot, x FROM text_tf UNION ALL
  SELECT p.id, v.slot + (SELECT count(*) FROM text_vocab), count(*) * v.idf
  FROM pairs p JOIN phrases v ON v.term = p.a || ' ' || p.b GROUP BY p.id, v.slot, v.idf
)""",
    "width AS (SELECT (SELECT count(*) FROM text_vocab) + (SELECT count(*) FROM phrases) AS v)",
]

TRAIN_WITH_PHRASES_SQL = (
    with_corpus(*vocab_ctes("text", 1000), *_PHRASE_CTES, *NAIVE_BAYES_CTES)
    + f"""SELECT v.id, v.target, v.prediction, v.p_positive, w.prediction AS words_prediction FROM verdicts v
JOIN ({naive_bayes_prefix(("text",), False, {"text": 1000})} SELECT id, prediction FROM verdicts) w ON w.id = v.id
WHERE NOT v.is_train"""
)
