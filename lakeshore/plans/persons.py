"""Person documents: shredding to typed rows, strict checks and person records.

A document is a JSON array of persons or one bare person object. A document is
quarantined whole when it is malformed (or neither array nor object) or when
any person lacks the strictly required ``id`` key (case matters; an explicit
null counts as present).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.json import elements, is_container, parse_document, scalar_text
from lakeshore.functions.json_columns import JsonColumn
from lakeshore.operators.merge import latest_per_key
from lakeshore.session import kept
from lakeshore.sources import batches, tables
from lakeshore.sources.lake_store import lasting_folder, write_aside

NAME_WIDTH = 50
SKILL_WIDTH = 8
PERSON = [
    JsonColumn("id", "int", strict=True),
    JsonColumn("firstName", f"nvarchar({NAME_WIDTH})", "$.info.name"),
    JsonColumn("lastName", f"nvarchar({NAME_WIDTH})", "$.info.surname"),
    JsonColumn("age", "int"),
    JsonColumn("dateOfBirth", "datetime2", "$.dob"),
]


def checked_documents(docs: DataFrame) -> DataFrame:
    """Documents with their persons (array<variant>) and a failure reason
    ('malformed', 'missing_id' or null)."""
    d = docs.withColumn("persons", elements(parse_document(F.col("doc"))))
    missing = F.exists("persons", lambda p: PERSON[0].refuses(p))
    reason = F.when(F.col("persons").isNull(), F.lit("malformed")).when(missing, F.lit("missing_id"))
    return d.withColumn("reason", reason)


def persons(docs: DataFrame) -> DataFrame:
    """One row per person of every passing document, with its position."""
    ok = checked_documents(docs).where(F.col("reason").isNull())
    p = ok.select("doc_id", "received_at", "source", F.posexplode("persons").alias("position", "p"))
    return p.select(
        "doc_id", "received_at", "source", F.col("position").cast("int").alias("position"), "p",
        *[c.value(F.col("p")).alias(c.name) for c in PERSON],
        F.try_variant_get("p", "$.info.skills", "array<variant>").alias("skills"),
    )


def _skill_text(e: Column) -> Column:
    return F.left(scalar_text(e), F.lit(SKILL_WIDTH))


PERSON_COLUMNS = ["doc_id", "id", "firstName", "lastName", "age", "dateOfBirth"]


def shred(docs: DataFrame) -> DataFrame:
    """One row per person and skill element; persons without a skills array
    (missing, empty or not an array) give one row with a null skill."""
    p = persons(docs)
    return p.select(*PERSON_COLUMNS, F.explode_outer("skills").alias("e")).select(
        *PERSON_COLUMNS, _skill_text(F.col("e")).alias("skill")
    )


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, "person_docs")


def shred_person_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed person-skill rows of every document that passes the checks; the others are
    written to the quarantine with the reason."""
    docs = _docs(spark, folder)
    write_aside(checked_documents(docs).where(F.col("reason").isNotNull()).drop("persons"), "quarantine/persons")
    return shred(docs)


def check_strict_person_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that cannot be shredded, with the reason."""
    return checked_documents(_docs(spark, folder)).where(F.col("reason").isNotNull()).select("doc_id", "reason")


def person_skills_fragment(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's skills value kept as JSON text when it is an array or
    object."""
    p = persons(_docs(spark, folder))
    raw = F.try_variant_get("p", "$.info.skills", "variant")
    return p.select(
        "doc_id", "position", "id", F.when(is_container(raw), F.to_json(raw)).alias("skills_json")
    )


def whole_years(start: Column, end: Column) -> Column:
    """Completed years from ``start`` to ``end``; a year completes at the same
    month, day and time of day."""
    stamp = lambda c: F.date_format(c, "MM-dd HH:mm:ss.SSSSSS")
    return F.year(end) - F.year(start) - F.when(stamp(end) < stamp(start), 1).otherwise(0)


def person_age_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Persons whose stated age is more than a year off their birth date at
    the time the document arrived."""
    p = persons(_docs(spark, folder)).where(F.col("age").isNotNull() & F.col("dateOfBirth").isNotNull())
    p = p.withColumn("expected_age", whole_years(F.col("dateOfBirth"), F.col("received_at")).cast("int"))
    return p.where(F.abs(F.col("age") - F.col("expected_age")) > 1).select(
        "doc_id", "position", "id", "age", "expected_age"
    )


def normalised_skill(skill: Column) -> Column:
    return F.lower(F.regexp_replace(skill, r"^\s+|\s+$", ""))


def skill_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct persons and mentions per skill, names normalised for case and
    surrounding spaces."""
    rows = shred(_docs(spark, folder)).where(F.col("id").isNotNull() & F.col("skill").isNotNull())
    return rows.groupBy(normalised_skill(F.col("skill")).alias("skill")).agg(
        F.count_distinct("id").alias("persons"), F.count(F.lit(1)).alias("mentions")
    )


# Which of two records of one person is later.
ARRIVAL = ["received_at", "doc_id", "position"]
RECORD = ["id", "doc_id", "firstName", "lastName", "age", "dateOfBirth", "skills"]


def current_persons(docs: DataFrame) -> DataFrame:
    """One record per person id: the latest person (document arrival, then document id,
    then position) replaces the whole record."""
    p = persons(docs).where(F.col("id").isNotNull())
    skills = F.array_sort(F.array_distinct(F.filter(F.transform("skills", _skill_text), lambda s: s.isNotNull())))
    p = p.withColumn("skills", F.coalesce(skills, F.array().cast("array<string>")))
    return latest_per_key(p.select(*RECORD, "received_at", "position"), ["id"], ARRIVAL)


def upsert_person_records(spark: SparkSession, folder: str) -> DataFrame:
    """The current record of every person in the documents, upserted into the landing
    zone's person table: a record there gives way to a later one only.

    Each run writes the table anew, as its next version."""
    current = kept(current_persons(_docs(spark, folder)))
    root = lasting_folder(spark, "persons", folder)
    done = batches.committed_batches(spark, root, "table")
    merged = current
    if done:
        stored = spark.read.schema(current.schema).parquet(batches.batch_folder(root, "table", done[-1]))
        merged = latest_per_key(stored.unionByName(current), ["id"], ARRIVAL)
    version = done[-1] + 1 if done else 0
    merged.write.mode("errorifexists").parquet(batches.batch_folder(root, "table", version))
    return current.select(*RECORD)


def approx_distinct_persons_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct person ids per document source (null is a source)."""
    p = persons(_docs(spark, folder)).where(F.col("id").isNotNull())
    return p.groupBy("source").agg(F.approx_count_distinct("id", 0.01).cast("double").alias("approx_persons"))
