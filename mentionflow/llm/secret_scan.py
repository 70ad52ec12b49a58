"""Credentials in documents, with a trained filter for false positives.

Patterns find every long run of letters and digits, and whatever is assigned to
a credential's name; most are digests, ids, card numbers, file names or plain
words. A random forest, trained from reviewed findings,
tells credentials apart by their length, how their characters follow each
other, how much of them is made of dictionary words, where the document comes
from, and the words around them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.columns import let, row_key, unused, words
from mentionflow.llm.reviewed_findings import COMMON_WORDS, reviewed_texts
from mentionflow.llm.storage import read, stored
from mentionflow.session import job_dir

# A run of at least 16 characters with a digit in it.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+=*"
NAMES = r"(?i)(token|secret|passw(or)?d|api_?key|access_?key|private_?key|credential|auth|bearer)"
# A credential's name with what is assigned to it, of any length and characters.
NAMED = NAMES + r"([_-]?key)?[\"']?\s*[=:]\s*"
ASSIGNED = NAMED + r"(\"[^\"\n]+\"|'[^'\n]+'|[^\s\"',;]+)"
DIGESTS = r"(?i)(commit|revision|\bsha-?\d*\b|\bmd5\b|checksum|digest|\bhash|etag|fingerprint|integrity|uuid)"
SAMPLES = r"(?i)\b(tests?|examples?|samples?|docs?|fixtures?|mocks?|demo)\b"
REPLACEMENT = "[secret]"
# Labelled findings of each kind that the forest learns from.
TRAINING_ROWS = 10_000
# The dictionary holds every word of four letters or more that makes up at
# least this share of them, so it can't have more than 2000.
FREQUENT = 1 / 2000
FEATURES = ["length", "digits", "capitals", "turns", "repeats", "covered", "sample_path", "named", "assigned", "quoted", "prose_around", "beyond_hex", "letters_alone", "digest_near"]


def findings(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """A row for each candidate in each text, in order, with the two words
    before it, its own word and the next: ``_key, path, found, before, word, after``.
    ``shown`` is the part of the text to look for when it is blotted out: a
    value that may be a common word is only meant where it is assigned."""

    def around(w: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.size(w) - 1), lambda i: F.get(w, i).rlike(CANDIDATE))
        near = lambda i, k: F.coalesce(F.get(w, i + k), F.lit(""))
        return F.transform(
            places,
            lambda i: F.struct(
                F.concat_ws(" ", near(i, -2), near(i, -1)).alias("before"), F.get(w, i).alias("word"), near(i, 1).alias("after")
            ),
        )

    some = docs.where(F.col("text").rlike(CANDIDATE))
    path = F.coalesce(F.col(path_col), F.lit("")).alias("path")
    rows = some.select(row_key("doc_id", "text").alias("_key"), "doc_id", path, F.explode(let(words(F.col("text")), around)).alias("f"))
    runs = rows.select("_key", "doc_id", "path", "f.*", F.explode(F.regexp_extract_all("f.word", F.lit(CANDIDATE), F.lit(0))).alias("found"))

    some = docs.where(F.col("text").rlike(ASSIGNED))
    each = F.explode(F.regexp_extract_all("text", F.lit(ASSIGNED), F.lit(0))).alias("shown")
    values = some.select(row_key("doc_id", "text").alias("_key"), "doc_id", path, each)
    values = values.withColumn("before", F.regexp_extract("shown", NAMED, 0)).withColumn("word", F.expr("substring(shown, length(before) + 1)"))
    values = values.withColumn("after", F.lit("")).withColumn("found", F.regexp_replace("word", "^[\"']|[\"']$", ""))
    values = values.where((F.col("found") != "") & ~F.col("found").rlike(f"^{CANDIDATE}$"))  # these are among the runs
    return runs.withColumn("shown", F.col("found")).unionByName(values)


def dictionary(docs: DataFrame, folder: str) -> list[str]:
    """All frequent lower-case words of at least four letters, and some common ones."""
    each = docs.select(F.explode(words(F.col("text"))).alias("word")).where(F.col("word").rlike("^[a-z]{4,}$"))
    counts = stored(each.groupBy("word").count(), folder, "words")
    total = counts.agg(F.sum("count")).first()[0] or 0
    return sorted({*COMMON_WORDS, *(r.word for r in counts.where(F.col("count") >= FREQUENT * total).collect())})


def described(found: DataFrame, known: list[str]) -> DataFrame:
    """Add the forest's features to findings."""
    text, length = F.col("found"), F.length("found")
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / length
    # Longer words first, so that a match takes as much as it can.
    any_word = "|".join(sorted(known, key=lambda w: (-len(w), w)))
    start = F.expr("substring_index(word, found, 1)")
    return found.withColumns(
        {
            "length": length.cast("double"),
            "digits": share("[0-9]"),
            "capitals": share("[A-Z]"),
            # Places where a letter follows a digit, a capital a small letter, or the other way round.
            "turns": share("(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])"),
            "repeats": share(r"(.)(?=\1)"),
            "covered": 1 - F.length(F.regexp_replace(F.lower(text), any_word, "")) / length,
            "sample_path": F.col("path").rlike(SAMPLES).cast("double"),
            "named": F.concat_ws(" ", "before", start).rlike(NAMES).cast("double"),
            "assigned": F.concat_ws(" ", "before", start).rlike("[=:]\\s*[\"']?$").cast("double"),
            "quoted": start.rlike("[\"']$").cast("double"),
            "prose_around": F.concat_ws(" ", "before", "after").rlike(r"^[\p{L}.,;]+ [\p{L}.,;]+ [\p{L}.,;]+$").cast("double"),
            "beyond_hex": share("[g-zG-Z]"),
            "letters_alone": (text.rlike(r"^\p{L}+[.!?)]*$") & ~start.rlike("[\"']$")).cast("double"),
            "digest_near": F.concat_ws(" ", "before", start, "after").rlike(DIGESTS).cast("double"),
        }
    )


def reviewed(spark: SparkSession) -> DataFrame:
    """The findings that come with the library, with their ``label``."""
    rows = [(i, text, "", label) for i, (text, label) in enumerate(reviewed_texts())]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string, source string, label double").coalesce(1)
    return findings(texts).join(F.broadcast(texts.select("doc_id", "label")), "doc_id")


def train(labelled: DataFrame, rows: int = TRAINING_ROWS):
    """A forest from described findings with a ``label`` of 0 or 1, at most
    ``rows`` distinct ones of each, picked by hash."""
    distinct = labelled.select("label", "found", "before", *FEATURES).dropDuplicates(["label", "found", "before"])
    of = lambda kind: distinct.where(F.col("label") == kind).orderBy(F.xxhash64("found", "before"), "found", "before").limit(rows)
    forest = RandomForestClassifier(numTrees=40, maxDepth=9, featureSubsetStrategy="5", subsamplingRate=0.7, seed=7)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(of(0.0).union(of(1.0)))
    # A copy has no training summary. That holds the session, which can't be sent to workers once it has observed metrics.
    return model.copy()


def scan(docs: DataFrame, folder: str, labelled: DataFrame | None = None) -> DataFrame:
    """``_key, doc_id, shown, found, score, secret``: every candidate in every row of
    ``docs``, and whether the forest takes it for a credential.

    ``labelled`` adds findings reviewed by the caller, as ``findings`` shapes
    them, with a ``label``. Null and empty texts hold none; a candidate found
    twice in a text gives two rows.
    """
    docs = docs.select("doc_id", "text", "source")
    known = dictionary(docs, folder)
    found = stored(described(findings(docs), known), folder, "findings")
    examples = reviewed(docs.sparkSession)
    if labelled is not None:
        examples = examples.unionByName(labelled.select(examples.columns))
    model = train(stored(described(examples, known), folder, "examples"))
    scored = model.transform(found).withColumn("score", vector_to_array("probability")[1])
    return scored.select("_key", "doc_id", "shown", "found", "score", (F.col("score") >= 0.5).alias("secret"))


def without_secrets(docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with every credential replaced by ``[secret]`` and ``n_chars``
    counted anew; all other rows as they are."""
    key, spots = unused(docs, "_key"), unused(docs, "_secrets")
    # The longest first, since one may be part of another.
    end = F.expr("substring_index(shown, found, -1)")  # a quote or nothing
    start = F.left("shown", F.length("shown") - F.length("found") - F.length(end))
    each = F.struct(F.length("shown").alias("length"), "shown", F.concat(start, F.lit(REPLACEMENT), end).alias("clean"))
    secrets = scan(docs, folder).where("secret").groupBy(F.col("_key").alias(key)).agg(F.sort_array(F.collect_set(each), asc=False).alias(spots))
    secrets = stored(secrets, folder, "secrets")
    joined = docs.withColumn(key, row_key("doc_id", "text")).join(secrets, key, "left")
    clean = F.aggregate(spots, F.col("text"), lambda text, s: F.replace(text, s["shown"], s["clean"]))
    text = F.when(F.col(spots).isNull(), F.col("text")).otherwise(clean)
    length = F.when(F.col(spots).isNull(), F.col("n_chars")).otherwise(F.length("text").cast("bigint"))
    return joined.withColumn("text", text).withColumn("n_chars", length).select(docs.columns)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate in every document, with the forest's verdict."""
    return scan(read(spark, root, "documents"), job_dir(spark, "secret-scan")).drop("_key", "shown")
