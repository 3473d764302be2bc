"""Finding credentials in texts, with a random forest that removes false positives.

A candidate is a long run of key-like characters.  Most are not
secrets (long words, card numbers, host names, file names), so a forest decides from the
candidate's length, how its characters alternate, how much of it is made of
dictionary words, the path of its document and the words around it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CANDIDATE = r"[A-Za-z0-9+/=_.\-]{16,}"
SPACES = r"[ \t\n\x0B\f\r]+"
# Parts of a word like {"api_key":"..."}: key-like runs, which may end in = signs, and separators.
PART = r"[A-Za-z0-9+/_.\-]+(?:=++(?![\x22'\\]*[A-Za-z0-9+/_.\-]))?|[=:]+"
# Names to which credentials are assigned, and headers that hold them; they label findings when nobody has.
SECRET_NAME = r"(?i)^\W*(?:[\w\-]*(?:token|secret|passw(?:or)?d|api_?key|access_?key|private_?key))\W*$"
SECRET_HEADER = r"(?i)authorization\W+(?:bearer|basic|token)\W*$"
SAMPLE = 20_000  # labelled findings the forest is fitted on
DICTIONARY = 300  # words
MASK = "<secret>"
NUMBERS = ["length", "digits", "capitals", "switches", "case_switches", "repeats", "covered"]


def findings(documents: DataFrame, path: str = "source") -> DataFrame:
    """Every candidate of every text: ``doc_id``, ``text_key`` (hash of id and text),
    ``word_no``, ``candidate``, ``path`` and two words ``before`` and one ``after``.

    Null and empty texts have none.  Repeated rows repeat their findings.
    """
    words = F.split("text", SPACES)
    # Only texts with a long enough run are split.
    split = documents.where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id", F.xxhash64("doc_id", "text").alias("text_key"), F.col(path).cast("string").alias("path"), words.alias("words")
    )
    holds = lambda i: (F.length(F.get("words", i)) >= 16) & F.get("words", i).rlike(CANDIDATE)
    placed = split.withColumn("word_no", F.explode(F.filter(F.sequence(F.lit(0), F.size("words") - 1), holds)))
    near = lambda step: F.coalesce(F.get("words", F.col("word_no") + step), F.lit(""))
    parts = F.regexp_extract_all(near(0), F.lit(PART), F.lit(0))
    # What stands around a candidate may be in the same word.
    around = placed.select("*", F.concat(F.array(near(-2), near(-1)), parts, F.array(near(1))).alias("around"))
    inner = around.select("*", F.posexplode(F.slice("around", F.lit(3), F.size("around") - 3)).alias("at", "candidate"))
    return inner.where((F.length("candidate") >= 16) & F.col("candidate").rlike("[A-Za-z0-9]")).select(
        "doc_id", "text_key", "word_no", "candidate", "path", F.slice("around", F.col("at") + 1, F.lit(2)).alias("before"), F.get("around", F.col("at") + 3).alias("after")
    )


def labelled_by_name(found: DataFrame) -> DataFrame:
    """Findings with ``label`` 1 if they are assigned to the name of a credential
    (``token = ...``, ``"password":"..."``) or stand in a header for one, else 0: a start
    where no findings were reviewed by hand."""
    last, name = F.get("before", F.lit(1)), F.get("before", F.lit(0))
    assigned = (last.isin("=", ":", ":=") & name.rlike(SECRET_NAME)) | last.rlike(SECRET_NAME) | F.concat_ws(" ", "before").rlike(SECRET_HEADER)
    return found.withColumn("label", F.coalesce(assigned, F.lit(False)).cast("double"))


def _share(pattern: str) -> Column:
    return F.regexp_count("candidate", F.lit(pattern)) / F.length("candidate")


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Findings with the numbers and words that the forest decides on."""
    inside = "|".join(dictionary) or "(?!)"
    left = F.length(F.regexp_replace(F.lower("candidate"), inside, ""))
    plain = lambda word: F.regexp_replace(F.lower(word), "[^\\p{L}=:]", "")
    return (
        found.withColumn("length", F.length("candidate").cast("double"))
        .withColumn("digits", _share("[0-9]"))
        .withColumn("capitals", _share("[A-Z]"))
        .withColumn("switches", _share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]"))
        .withColumn("case_switches", _share("(?<=[a-z])[A-Z]"))
        .withColumn("repeats", _share(r"(.)(?=\1)"))
        .withColumn("covered", 1 - left / F.length("candidate"))
        .withColumn(
            "context",
            F.concat(
                F.transform("before", lambda w: F.concat(F.lit("before "), plain(w))),
                F.array(F.concat(F.lit("after "), plain(F.col("after")))),
                F.transform(F.split(F.coalesce("path", F.lit("")), "[/.]"), lambda w: F.concat(F.lit("path "), w)),
            ),
        )
    )


class SecretForest:
    """A fitted forest and the dictionary that its features need."""

    def __init__(self, dictionary: list[str], model: PipelineModel | None):
        self.dictionary, self.model = dictionary, model

    def score(self, found: DataFrame) -> DataFrame:
        """Findings with ``probability`` and ``is_secret`` (0.5 or more).

        If no findings of both labels were there to learn from, the name that a
        finding is assigned to decides.
        """
        if self.model is None:
            named = labelled_by_name(found).withColumnRenamed("label", "probability")
            return named.withColumn("is_secret", F.col("probability") >= 0.5)
        scored = self.model.transform(with_features(found, self.dictionary))
        probability = F.get(vector_to_array("scores"), F.lit(1))
        return scored.select(*found.columns, probability.alias("probability")).withColumn("is_secret", F.col("probability") >= 0.5)


def fit_forest(labelled: DataFrame, sample: int = SAMPLE) -> SecretForest:
    """Fit on at most ``sample`` findings of each ``label``, those with the smallest hashes.

    The dictionary is the most frequent words of three letters or more around
    the sampled findings.
    """
    order = F.xxhash64("candidate", "before", "after", "path")
    columns = ["candidate", "path", "before", "after", "label"]
    halves = [
        labelled.where(F.col("label") == label).select(*columns).dropDuplicates(["candidate", "label"]).orderBy(order, "candidate").limit(sample)
        for label in (0.0, 1.0)
    ]
    chosen = reduce(DataFrame.unionByName, halves).repartition(1).sortWithinPartitions("candidate", "label").persist()
    try:
        around = chosen.select(F.explode(F.concat("before", F.array("after"))).alias("word"))
        words = around.select(F.lower("word").alias("word")).where(F.col("word").rlike("^[a-z]{3,}$")).groupBy("word").count()
        dictionary = [r.word for r in words.orderBy(F.desc("count"), "word").limit(DICTIONARY).collect()]
        if chosen.select("label").distinct().count() < 2:
            return SecretForest(dictionary, None)
        stages = [
            HashingTF(inputCol="context", outputCol="context_vector", numFeatures=512, binary=True),
            VectorAssembler(inputCols=[*NUMBERS, "context_vector"], outputCol="features"),
            RandomForestClassifier(
                featuresCol="features", labelCol="label", probabilityCol="scores", rawPredictionCol="votes", numTrees=30, maxDepth=6, seed=7
            ),
        ]
        return SecretForest(dictionary, Pipeline(stages=stages).fit(with_features(chosen, dictionary)))
    finally:
        chosen.unpersist()


def scan(documents: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """All findings of all documents with their probability of being a secret.

    ``labelled`` holds reviewed findings (as from ``findings``, with ``label`` 0 or
    1); without it, findings of these documents are labelled by name.
    """
    found = findings(documents)
    return fit_forest(labelled_by_name(found) if labelled is None else labelled).score(found)


def masked(documents: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Documents with every secret in ``text`` replaced by a mask; all rows and columns stay.

    Longer secrets are replaced first, as a shorter one may be a part of them.  Only
    texts with a long enough run can hold a candidate, so only these are joined to
    the findings.
    """
    longest_first = F.array_sort(F.collect_set(F.struct((-F.length("candidate")).alias("order"), "candidate")))
    secrets = scan(documents, labelled).where("is_secret").groupBy("text_key").agg(longest_first.alias("secrets"))
    may_hold = F.coalesce(F.col("text").rlike(CANDIDATE), F.lit(False))
    rows = documents.where(may_hold).select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("text_key"))
    clean = F.aggregate("secrets.candidate", F.col("row.text"), lambda text, secret: F.replace(text, secret, F.lit(MASK)))
    text = F.when(F.col("secrets").isNull(), F.col("row.text")).otherwise(clean)
    replaced = rows.join(secrets, "text_key", "left").select(F.col("row").withField("text", text).alias("row"))
    return documents.where(~may_hold).unionByName(replaced.select("row.*"))


def secret_findings(spark, base_dir: str) -> DataFrame:
    """Every candidate in the documents with its verdict; the value itself is only hinted at."""
    found = scan(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        F.col("word_no").cast("long").alias("word_no"),
        F.concat(F.substring("candidate", 1, 4), F.lit("...")).alias("hint"),
        F.sha2("candidate", 256).alias("candidate_sha256"),
        F.length("candidate").alias("n_chars"),
        "probability",
        "is_secret",
    )
