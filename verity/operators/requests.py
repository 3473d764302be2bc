"""Scoring requests from the web form: de-duplication, validation, routing and
their conversion to article rows that the saved models accept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verity.functions.text import form_trim, is_blank
from verity.functions.text import FORM_TRIM_CHARS

# Date marker of request rows, which sets them apart from context articles.
REQUEST_DATE = "user"

# Model families a request may name, exactly as the form sends them.
MODEL_FAMILIES = ("rf", "nb")

# Validation outcomes, in the order checks run; the first failure wins.
EMPTY_NEWS = "empty news"
EMPTY_SUBJECT = "empty subject"
UNKNOWN_MODEL = "unknown model"
ACCEPTED = "accepted"
OUTCOMES = (ACCEPTED, EMPTY_NEWS, EMPTY_SUBJECT, UNKNOWN_MODEL)

# Subject value that selects a family's text-only model (after trimming and lower-casing).
NO_SUBJECT = "none"


def requests_from_texts(spark, texts, subject: str = NO_SUBJECT, model: str = "nb") -> DataFrame:
    """Request rows for a few ad hoc texts, numbered from 1 and stamped now,
    for scoring articles typed in by hand with a saved model."""
    from datetime import datetime, timezone

    from verity.sources.tables import REQUEST_SCHEMA

    now = datetime.now(timezone.utc)
    rows = [(i, now, now, text, subject, model) for i, text in enumerate(texts, start=1)]
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def dedup_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; repeated submissions are identical copies."""
    return requests.dropDuplicates(["request_id"])


def lateness_seconds() -> Column:
    """Whole seconds from submission to receipt, rounded down."""
    micros = F.unix_micros("received_at") - F.unix_micros("submitted_at")
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def request_articles(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each request as an article row: its news is both title and text.
    Columns named in ``keep`` are carried along after request_id."""
    return requests.select(
        "request_id",
        *keep,
        F.col("news").alias("title"),
        F.col("news").alias("text"),
        "subject",
        F.lit(REQUEST_DATE).alias("date"),
        F.lit(None).cast("int").alias("target"),
    )


def sample_as_articles(sample: DataFrame) -> DataFrame:
    """Context articles aligned by column position: Title, text, subject, date, target."""
    title, text, subject, date, target = sample.columns[:5]
    return sample.select(
        F.lit(None).cast("bigint").alias("request_id"),
        F.col(title).alias("title"),
        F.col(text).alias("text"),
        F.col(subject).alias("subject"),
        F.col(date).alias("date"),
        F.when(F.col(target) == "0", 0).when(F.col(target) == "1", 1).cast("int").alias("target"),
    )


def request_union(request_rows: DataFrame, sample: DataFrame) -> DataFrame:
    """Request articles followed by the context articles."""
    return request_rows.unionByName(sample_as_articles(sample))


def request_rows_only(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("date") == F.lit(REQUEST_DATE))


def reject_reason() -> Column:
    """The first failed check of a form request, or null when it is valid."""
    return (
        F.when(is_blank("news", FORM_TRIM_CHARS), F.lit(EMPTY_NEWS))
        .when(is_blank("subject", FORM_TRIM_CHARS), F.lit(EMPTY_SUBJECT))
        .when(~F.coalesce(F.col("model").isin(*MODEL_FAMILIES), F.lit(False)), F.lit(UNKNOWN_MODEL))
    )


def route() -> Column:
    """Variant serving a valid request: the family's text-only model when the
    subject is 'none' in any case or padding, else its with-subject model."""
    simple = F.lower(form_trim("subject")) == F.lit(NO_SUBJECT)
    return F.concat(F.col("model"), F.when(simple, F.lit("_simple")).otherwise(F.lit("_with_subject")))


def validate_and_route(requests: DataFrame) -> DataFrame:
    """Adds reject_reason, valid and variant (null when rejected)."""
    checked = requests.withColumn("reject_reason", reject_reason())
    return checked.withColumn("valid", F.col("reject_reason").isNull()).withColumn(
        "variant", F.when(F.col("valid"), route())
    )


ROUTED_VARIANTS = ("nb_simple", "nb_with_subject", "rf_simple", "rf_with_subject")


def score_routed(checked: DataFrame, models: dict, keep: tuple[str, ...] = ()) -> DataFrame:
    """Verdicts of routed requests plus one row per rejected request.

    ``checked`` carries reject_reason, valid and variant; ``models`` maps each
    routed variant name to its loaded pipeline.  Each valid request is scored
    once, by the model it is routed to.  Columns named in ``keep`` are carried
    through after request_id.
    """
    from functools import reduce

    from verity.operators.models import p_positive

    parts = []
    for name, model in models.items():
        rows = request_articles(checked.filter(F.col("variant") == name), keep)
        parts.append(
            model.transform(rows).select(
                "request_id",
                *keep,
                F.lit(name).alias("variant"),
                F.lit(None).cast("string").alias("reject_reason"),
                F.col("prediction").cast("double").alias("prediction"),
                p_positive().alias("p_positive"),
            )
        )
    unserved = checked.filter(~F.col("valid") | ~F.col("variant").isin(*models.keys()))
    parts.append(
        unserved.select(
            "request_id",
            *keep,
            F.lit(None).cast("string").alias("variant"),
            F.coalesce("reject_reason", F.lit("no model for variant")).alias("reject_reason"),
            F.lit(None).cast("double").alias("prediction"),
            F.lit(None).cast("double").alias("p_positive"),
        )
    )
    return reduce(lambda a, b: a.unionByName(b), parts)
