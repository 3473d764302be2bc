"""Request jobs: the form's submissions validated, routed and scored in batch."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verity.concurrency import map_concurrently
from verity.functions.text import WHITESPACE_CHARS, is_blank
from verity.functions.time import utc_day
from verity.operators import requests as req
from verity.operators.corpus import train_flag
from verity.operators.models import VARIANTS, fit_variants, score
from verity.operators.models import variant as model_variant
from verity.plans.articles import load_corpus, load_measures, load_split_corpus
from verity.plans.models import published
from verity.plans.sql_common import WHITESPACE_SQL, form_blank_sql, naive_bayes_prefix, score_docs_ctes, with_corpus
from verity.session import fresh_folder
from verity.sources.models import load_model, save_model
from verity.sources.tables import read_table
from verity.sources.verdicts import verdict_json, write_json_lines


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return req.dedup_requests(read_table(spark, base_dir, "score_requests"))


def _checked(spark: SparkSession, base_dir: str, *columns: Column | str) -> DataFrame:
    """``request_id`` and small values of each validated and routed request.

    Copies of a request are identical, so the values are computed before copies
    are dropped and the shuffle carries no texts.
    """
    checked = req.validate_and_route(read_table(spark, base_dir, "score_requests"))
    return req.dedup_requests(checked.select("request_id", *columns))


def request_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request id once, with its lateness in whole seconds."""
    return _requests(spark, base_dir).withColumn("lateness_seconds", req.lateness_seconds())


def request_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request as an article row (news as title and text, date 'user')."""
    return req.request_articles(_requests(spark, base_dir))


def request_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request articles followed by the fixed context articles."""
    sample = read_table(spark, base_dir, "sample_articles")
    return req.request_union(req.request_articles(_requests(spark, base_dir)), sample)


def request_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the request rows of the request-plus-context union."""
    return req.request_rows_only(request_union(spark, base_dir)).select("request_id", "title", "text")


def request_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request with valid and its first failed check."""
    return _checked(spark, base_dir, "valid", "reject_reason")


def request_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model variant serving each valid request."""
    checked = _checked(spark, base_dir, "valid", "model", "subject", "variant")
    return checked.filter(F.col("valid")).drop("valid")


def reject_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per validation outcome; always one row per outcome."""
    checked = _checked(spark, base_dir, "reject_reason")
    outcome = F.coalesce(F.col("reject_reason"), F.lit(req.ACCEPTED))
    counts = checked.agg(
        *[
            F.sum(F.when(outcome == o, 1).otherwise(0)).cast("bigint").alias(f"n{i}")
            for i, o in enumerate(req.OUTCOMES)
        ]
    )
    pairs = ", ".join(f"'{o}', n{i}" for i, o in enumerate(req.OUTCOMES))
    return counts.select(F.expr(f"stack({len(req.OUTCOMES)}, {pairs}) AS (outcome, requests)")).select(
        "outcome", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests")
    )


def _saved_or_fitted(spark: SparkSession, base_dir: str, name: str, model_dir: str | None, out_dir: str):
    """The named variant as saved in ``model_dir``, or fitted now and saved in ``out_dir``."""
    folder = model_variant(name).folder
    if model_dir is None:
        corpus = load_split_corpus(spark, base_dir, materialize=True)
        save_model(fit_variants(corpus, [name]).models[name], f"{out_dir}/{folder}")
    return load_model(f"{model_dir or out_dir}/{folder}")


def viral_request_texts(spark: SparkSession, base_dir: str, min_requests: int = 3) -> DataFrame:
    """Texts that at least ``min_requests`` requests carry, with their first and last
    submission and the text-only naive Bayes verdict, to watch coordinated submissions.

    Requests are counted by a digest of their text, so the texts themselves are
    only fetched, once each, for those found.
    """
    raw = read_table(spark, base_dir, "score_requests").filter(~is_blank("news", req.FORM_TRIM_CHARS))
    digest = F.sha2("news", 256).alias("digest")
    viral = (
        raw.select("request_id", "submitted_at", digest)
        .dropDuplicates(["request_id"])
        .groupBy("digest")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("requests"),
            F.min("submitted_at").alias("first_submitted"),
            F.max("submitted_at").alias("last_submitted"),
        )
        .filter(F.col("requests") >= min_requests)
    )
    texts = raw.select("request_id", "news", "subject", digest).join(viral, "digest").dropDuplicates(["digest"])
    model = _saved_or_fitted(spark, base_dir, "nb_simple", None, fresh_folder(spark, "viral_request_texts"))
    measures = ("requests", "first_submitted", "last_submitted")
    scored = score(model, req.request_articles(texts, keep=measures), keep=("text", *measures))
    return scored.withColumnRenamed("text", "news")


def score_requests_json(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    variant: str = "nb_simple",
    model_dir: str | None = None,
) -> DataFrame:
    """Score every request's news with the saved text-only naive Bayes model and
    write the verdicts as JSON lines.

    With ``model_dir``, the ``variant`` saved there is used and nothing is fitted.
    Else it is fitted on the corpus and saved, then loaded once; requests are scored in a union with the context articles, of which only the
    request rows are kept.
    """
    out_dir = out_dir or fresh_folder(spark, "score_requests_json")
    model = _saved_or_fitted(spark, base_dir, variant, model_dir, out_dir)
    rows = req.request_rows_only(request_union(spark, base_dir))
    scored = score(model, rows, keep=("request_id",)).withColumn("verdict", verdict_json())
    write_json_lines(scored, f"{out_dir}/verdicts")
    return spark.read.schema("request_id bigint, prediction double, p_positive double, verdict string").json(
        f"{out_dir}/verdicts"
    )


def score_requests_by_variant(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Probability of fake that each of the six variants gives every request.

    The models are those saved in ``model_dir``; without it they are fitted on the
    corpus and saved first.  All six run over the same row, so nothing is joined.
    """
    if model_dir is None:
        models = fit_saved_models(spark, base_dir, fresh_folder(spark, "score_requests_by_variant"), VARIANTS)
    else:
        models = map_concurrently(lambda name: load_model(f"{model_dir}/{VARIANTS[name].folder}"), VARIANTS)
    rows = req.request_articles(_requests(spark, base_dir)).select("request_id", "title", "text", "subject")
    for name in VARIANTS:
        rows = score(models[name], rows, keep=rows.columns).drop("prediction").withColumnRenamed("p_positive", name)
    return rows.select("request_id", *VARIANTS)


PRIOR = "(prior)"


def explain_request_verdicts(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """What pushed each request's text-only naive Bayes verdict towards fake (above
    0) or real (below): one row per vocabulary term in its news and one for the prior.

    A request's contributions sum to the log odds of fake.  They come from the
    counts that the model itself takes of each row, so nothing is shuffled after
    copies are dropped.
    """
    model = _saved_or_fitted(spark, base_dir, "nb_simple", model_dir, fresh_folder(spark, "explain_request_verdicts"))
    _, counter, weighting, _, bayes = model.stages
    theta, prior = bayes.theta.toArray(), bayes.pi.toArray()
    weights = weighting.getScalingVec().toArray() * (theta[1] - theta[0])
    slots = F.array(*(F.struct(F.lit(t).alias("term"), F.lit(float(w)).alias("weight")) for t, w in zip(counter.vocabulary, weights)))

    def row(term: Column, occurrences: Column, contribution: Column) -> Column:
        return F.struct(term.alias("term"), occurrences.cast("bigint").alias("occurrences"), contribution.alias("contribution"))

    pushes = F.zip_with(slots, vector_to_array(F.col(counter.getOutputCol())), lambda s, n: row(s.term, n, n * s.weight))
    found = F.filter(pushes, lambda p: p.occurrences > 0)
    start = F.array(row(F.lit(PRIOR), F.lit(0), F.lit(float(prior[1] - prior[0]))))
    counted = model.transform(req.request_articles(_requests(spark, base_dir)))
    return counted.select("request_id", F.inline(F.concat(found, start)))


def fit_saved_models(spark: SparkSession, base_dir: str, model_dir: str, names=req.ROUTED_VARIANTS) -> dict:
    """Fit the named variants (by default the four routed ones) on the corpus, save each, load each once."""
    corpus = load_split_corpus(spark, base_dir, materialize=True)
    trained = fit_variants(corpus, names)

    def save_and_load(name: str):
        path = f"{model_dir}/{model_variant(name).folder}"
        save_model(trained.models[name], path)
        return load_model(path)

    return map_concurrently(save_and_load, names)


def routed_request_scoring(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, route and score every request; one verdict or reject reason each,
    written to one table."""
    out_dir = out_dir or fresh_folder(spark, "routed_request_scoring")
    models = fit_saved_models(spark, base_dir, f"{out_dir}/models")
    checked = req.validate_and_route(_requests(spark, base_dir)).checkpoint(eager=True)
    req.score_routed(checked, models).write.mode("errorifexists").parquet(f"{out_dir}/verdicts")
    return spark.read.schema(
        "request_id bigint, variant string, reject_reason string, prediction double, p_positive double"
    ).parquet(f"{out_dir}/verdicts")


def verdict_counts_by_variant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests served and flagged per routed variant."""
    routed = routed_request_scoring(spark, base_dir)
    return (
        routed.filter(F.col("variant").isNotNull())
        .groupBy("variant")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("requests"),
            F.sum(F.when(F.col("prediction") == 1.0, 1).otherwise(0)).cast("bigint").alias("flagged"),
        )
    )



def request_outcomes_by_day(spark: SparkSession, base_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """Daily monitoring of the form: requests per submission day (UTC) by
    validation outcome, and how many arrived more than an hour late."""
    late = req.lateness_seconds() > late_after_seconds
    checked = _checked(spark, base_dir, "reject_reason", utc_day("submitted_at").alias("day"), late.alias("late"))
    outcome = F.coalesce(F.col("reject_reason"), F.lit(req.ACCEPTED))
    return checked.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        *[F.sum(F.when(outcome == o, 1).otherwise(0)).cast("bigint").alias(o.replace(" ", "_")) for o in req.OUTCOMES],
        F.sum(F.when(F.col("late"), 1).otherwise(0)).cast("bigint").alias("late"),
    )



def routed_verdicts_by_day(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily service monitor: per submission day (UTC) and routed variant, the
    requests served and how many were flagged as fake."""
    out_dir = out_dir or fresh_folder(spark, "routed_verdicts_by_day")
    models = fit_saved_models(spark, base_dir, f"{out_dir}/models")
    checked = req.validate_and_route(_requests(spark, base_dir)).withColumn("day", utc_day("submitted_at"))
    # Each routed variant reads the validated requests; de-duplicate them once.
    checked = checked.checkpoint(eager=True)
    routed = req.score_routed(checked, models, keep=("day",)).filter(F.col("variant").isNotNull())
    return routed.groupBy("day", "variant").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.sum(F.when(F.col("prediction") == 1.0, 1).otherwise(0)).cast("bigint").alias("flagged"),
    )


def subject_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per submission day (UTC): valid requests routed to a with-subject model,
    and how many of them name a subject that no training article carries
    (compared exactly), so the model falls back to its unseen-subject slot.

    Requests are counted by day and subject first, so a subject that most of them
    name joins as one row a day."""
    articles = load_measures(spark, base_dir, subject=F.col("subject"))
    known = articles.filter(train_flag() & F.col("subject").isNotNull()).select("subject").distinct()
    known = known.withColumn("known", F.lit(True))
    checked = _checked(spark, base_dir, "variant", "subject", utc_day("submitted_at").alias("day"))
    counts = checked.filter(F.col("variant").endswith("_with_subject")).groupBy("day", "subject").agg(F.count("*").alias("n"))
    return counts.join(known, "subject", "left").groupBy("day").agg(
        F.sum("n").alias("requests"),
        F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("unseen_subject"),
    ).withColumn("unseen_share", F.col("unseen_subject") / F.col("requests"))


def request_background(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request with a subject beside the latest article on it from before that day.

    Articles are first reduced to one per subject and day, and requests to their
    subjects and days, so a popular subject is a few rows where the two meet.
    """

    def topic(subject: str) -> Column:
        return F.translate(F.btrim(subject, F.lit(WHITESPACE_CHARS)), ascii_uppercase, ascii_lowercase)

    asked = _requests(spark, base_dir).select("request_id", topic("subject").alias("topic"), utc_day("submitted_at").alias("day"))
    asked = asked.where(~F.col("topic").isin("", req.NO_SUBJECT))
    article = F.struct(F.col("id").alias("article_id"), published(F.col("date")).alias("published"), "title", "target")
    articles = load_corpus(spark, base_dir).select(topic("subject").alias("topic"), article.alias("article"))
    newest = articles.where("article.published is not null and topic is not null").groupBy("topic", F.col("article.published").alias("day"))
    newest = newest.agg(F.max_by("article", "article.article_id").alias("article"))
    # On each day, requests come before the day's own articles.
    both = asked.select("topic", "day").distinct().unionByName(newest, allowMissingColumns=True)
    so_far = Window.partitionBy("topic").orderBy("day", F.col("article").isNotNull())
    last = both.select("topic", "day", "article", F.last("article", ignorenulls=True).over(so_far).alias("known")).where("article is null")
    found = asked.join(last.drop("article"), ["topic", "day"])
    return found.select("request_id", "known.*", F.date_diff("day", "known.published").alias("age_days"))


def reviewed_request_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per routed variant, how often its verdict agreed with what editors found later."""
    reviews = read_table(spark, base_dir, "request_reviews")
    finding = F.lower(F.btrim("finding", F.lit(WHITESPACE_CHARS)))
    decided = reviews.withColumn("finding", finding).where(F.col("finding").isin("fake", "real"))
    # The last review decides; copies of a review change nothing.
    is_fake = F.max_by(F.col("finding") == "fake", F.struct("reviewed_at", "review_id")).alias("is_fake")
    decided = decided.groupBy("request_id").agg(is_fake)
    served = routed_request_scoring(spark, base_dir).where("variant is not null").join(decided, "request_id")
    flagged = F.col("prediction") == 1.0
    return served.groupBy("variant").agg(
        F.count("*").alias("reviewed"),
        F.count_if("is_fake").alias("fake"),
        F.count_if(flagged).alias("flagged"),
        F.count_if(flagged == F.col("is_fake")).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("reviewed"))


# Reference SQL (DuckDB) stating what each job returns; tests compare the jobs with it.

_REQUESTS = "requests AS (SELECT DISTINCT * FROM score_requests)"

_REQUEST_ARTICLES = """SELECT request_id, news AS title, news AS text, subject, 'user' AS date,
  CAST(NULL AS INTEGER) AS target FROM requests"""

_SAMPLE_ARTICLES = """SELECT CAST(NULL AS BIGINT) AS request_id, "Title" AS title, text, subject, date,
  CASE WHEN target = '0' THEN 0 WHEN target = '1' THEN 1 END AS target FROM sample_articles"""

_CHECKED = f"""checked AS (
  SELECT *, CASE WHEN {form_blank_sql('news')} THEN 'empty news'
                 WHEN {form_blank_sql('subject')} THEN 'empty subject'
                 WHEN model IS NULL OR model NOT IN ('rf', 'nb') THEN 'unknown model' END AS reject_reason
  FROM requests
)"""

_VARIANT = """model || CASE WHEN regexp_full_match(lower(subject), '[\\x00-\\x20]*none[\\x00-\\x20]*')
  THEN '_simple' ELSE '_with_subject' END"""

REQUEST_DEDUP_SQL = f"""WITH {_REQUESTS}
SELECT request_id, submitted_at, received_at, news, subject, model,
  floor((epoch_us(received_at) - epoch_us(submitted_at)) / 1000000)::BIGINT AS lateness_seconds FROM requests"""

REQUEST_ARTICLES_SQL = f"WITH {_REQUESTS}\n{_REQUEST_ARTICLES}"

REQUEST_UNION_SQL = f"WITH {_REQUESTS}\n{_REQUEST_ARTICLES}\nUNION ALL\n{_SAMPLE_ARTICLES}"

REQUEST_FILTER_SQL = f"""WITH {_REQUESTS}, u AS ({_REQUEST_ARTICLES} UNION ALL {_SAMPLE_ARTICLES})
SELECT request_id, title, text FROM u WHERE date = 'user'"""

REQUEST_VALIDATION_SQL = f"""WITH {_REQUESTS}, {_CHECKED}
SELECT request_id, reject_reason IS NULL AS valid, reject_reason FROM checked"""

REQUEST_ROUTING_SQL = f"""WITH {_REQUESTS}, {_CHECKED}
SELECT request_id, model, subject, {_VARIANT} AS variant FROM checked WHERE reject_reason IS NULL"""

REJECT_REASON_COUNTS_SQL = f"""WITH {_REQUESTS}, {_CHECKED},
outcomes AS (SELECT * FROM (VALUES ('accepted'), ('empty news'), ('empty subject'), ('unknown model')) o(outcome))
SELECT o.outcome, (SELECT count(*) FROM checked c WHERE coalesce(c.reject_reason, 'accepted') = o.outcome) AS requests
FROM outcomes o"""

# Scores of request texts under text-only naive Bayes fitted on the corpus.
SCORED_REQUESTS_SQL = (
    naive_bayes_prefix(("text",), False).rstrip("\n")
    + f",\n{_REQUESTS},\n"
    + ",\n".join(score_docs_ctes("requests", "request_id", "news"))
    + "\nSELECT doc_id AS request_id, prediction, p_positive FROM doc_verdicts"
)

EXPLAIN_REQUEST_VERDICTS_SQL = (
    naive_bayes_prefix(("text",), False).rstrip("\n")
    + f",\n{_REQUESTS},\n"
    + score_docs_ctes("requests", "request_id", "news")[0]
    + """
SELECT t.doc_id AS request_id, v.term, count(*) AS occurrences, count(*) * v.idf * (b.theta - a.theta) AS contribution
FROM doc_terms t JOIN text_vocab v ON v.term = t.term
JOIN theta a ON a.slot = v.slot AND a.k = 0 JOIN theta b ON b.slot = v.slot AND b.k = 1
GROUP BY t.doc_id, v.term, v.idf, a.theta, b.theta
UNION ALL
SELECT r.request_id, '(prior)', 0, b.prior - a.prior FROM requests r, prior a, prior b WHERE a.k = 0 AND b.k = 1"""
)

VIRAL_REQUEST_TEXTS_SQL = f"""WITH scored AS ({SCORED_REQUESTS_SQL}), {_REQUESTS}
SELECT r.news, count(*) AS requests, min(r.submitted_at) AS first_submitted, max(r.submitted_at) AS last_submitted,
  min(s.prediction) AS prediction, min(s.p_positive) AS p_positive
FROM requests r JOIN scored s USING (request_id) WHERE NOT {form_blank_sql('r.news')}
GROUP BY r.news HAVING count(*) >= 3"""

REQUEST_OUTCOMES_BY_DAY_SQL = f"""WITH {_REQUESTS}, {_CHECKED}
SELECT (DATE '1970-01-01' + CAST(floor(epoch_us(submitted_at) / 86400000000) AS INTEGER)) AS day, count(*) AS requests,
  count(*) FILTER (WHERE reject_reason IS NULL) AS accepted,
  count(*) FILTER (WHERE reject_reason = 'empty news') AS empty_news,
  count(*) FILTER (WHERE reject_reason = 'empty subject') AS empty_subject,
  count(*) FILTER (WHERE reject_reason = 'unknown model') AS unknown_model,
  count(*) FILTER (WHERE floor((epoch_us(received_at) - epoch_us(submitted_at)) / 1000000) > 3600) AS late
FROM checked GROUP BY (DATE '1970-01-01' + CAST(floor(epoch_us(submitted_at) / 86400000000) AS INTEGER))"""

# Scores of request texts under naive Bayes on title, text and subject: the
# news is both title and text, the subject is passed through.
SCORED_REQUESTS_WITH_SUBJECT_SQL = (
    naive_bayes_prefix(("title", "text"), True).rstrip("\n")
    + f",\n{_REQUESTS},\n"
    + ",\n".join(score_docs_ctes("requests", "request_id", "news", ("title", "text"), "subject"))
    + "\nSELECT doc_id AS request_id, prediction, p_positive FROM doc_verdicts"
)

SUBJECT_DRIFT_SQL = with_corpus(
    "known AS (SELECT DISTINCT subject FROM split WHERE is_train AND subject IS NOT NULL)",
    _REQUESTS,
    _CHECKED,
) + f"""SELECT (DATE '1970-01-01' + CAST(floor(epoch_us(submitted_at) / 86400000000) AS INTEGER)) AS day, count(*) AS requests,
  count(*) FILTER (WHERE subject NOT IN (SELECT subject FROM known)) AS unseen_subject,
  count(*) FILTER (WHERE subject NOT IN (SELECT subject FROM known)) / count(*) AS unseen_share
FROM checked WHERE reject_reason IS NULL AND NOT regexp_full_match(lower(subject), '[\\x00-\\x20]*none[\\x00-\\x20]*')
GROUP BY (DATE '1970-01-01' + CAST(floor(epoch_us(submitted_at) / 86400000000) AS INTEGER))"""

REQUEST_BACKGROUND_SQL = (
    with_corpus(
        """dated AS (
  SELECT *, try_strptime(trim(date), ['%B %d, %Y', '%b %d, %Y', '%d-%b-%y', '%d-%B-%y'])::DATE AS published FROM corpus
)""",
        f"asked AS (SELECT DISTINCT request_id, submitted_at, lower(trim(subject, {WHITESPACE_SQL})) AS topic FROM score_requests)",
    )
    + f"""SELECT a.request_id, arg_max(d.id, (d.published, d.id)) AS article_id, max(d.published) AS published,
  arg_max({{'title': d.title}}, (d.published, d.id)).title AS title, arg_max(d.target, (d.published, d.id)) AS target,
  (a.submitted_at::DATE - max(d.published))::INTEGER AS age_days
FROM asked a LEFT JOIN dated d ON lower(trim(d.subject, {WHITESPACE_SQL})) = a.topic AND d.published < a.submitted_at::DATE
WHERE a.topic NOT IN ('', 'none') GROUP BY a.request_id, a.submitted_at"""
)
