"""Reading the article table and the small side tables under declared schemas."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Files that are checked side by side. Executors read them; the driver only waits.
CHECKS_AT_ONCE = 32

NEWS_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.IntegerType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("sentiment", T.DoubleType(), True),
        T.StructField("keywords", T.MapType(T.StringType(), T.IntegerType(), True), True),
        T.StructField("significant_keywords", T.ArrayType(T.StringType(), True), True),
        T.StructField("archive", T.StringType(), True),
    ]
)

# Types a column may arrive as and still be read as the declared type.
# A month may be delivered as a yyyyMM string; it is cast, a non-number
# becoming null.
_ACCEPTED = {
    "timestamp": (T.IntegerType(), T.StringType(), T.LongType(), T.ShortType()),
    "source": (T.StringType(),),
    "sentiment": (T.DoubleType(), T.FloatType()),
    "keywords": (
        T.MapType(T.StringType(), T.IntegerType(), True),
        T.MapType(T.StringType(), T.IntegerType(), False),
        T.MapType(T.StringType(), T.LongType(), True),
        T.MapType(T.StringType(), T.LongType(), False),
    ),
    "significant_keywords": (
        T.ArrayType(T.StringType(), True),
        T.ArrayType(T.StringType(), False),
    ),
    "archive": (T.StringType(),),
}

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("session_id", T.StringType(), True),
        T.StructField("route", T.StringType(), True),
        T.StructField("argument", T.StringType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

TOPICS_SCHEMA = T.StructType([T.StructField("query", T.StringType(), True)])

STEMS_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType(), True),
        T.StructField("stem", T.StringType(), True),
    ]
)


class SchemaMismatch(ValueError):
    """Raised when an input cannot be read as the declared schema."""

    def __init__(self, problems: dict[str, str]):
        self.problems = problems
        detail = "; ".join(f"{name}: {why}" for name, why in sorted(problems.items()))
        super().__init__(f"input does not match the declared schema: {detail}")


def schema_problems(schema: T.StructType) -> list[str]:
    """Why ``schema`` cannot be read as the article schema; empty when it can."""
    fields = {f.name: f.dataType for f in schema.fields}
    problems = []
    for name, accepted in _ACCEPTED.items():
        if name not in fields:
            problems.append(f"missing column {name}")
        elif not any(fields[name] == a for a in accepted):
            problems.append(f"column {name} is {fields[name].simpleString()}")
    return problems


def check_file(spark: SparkSession, path: str) -> tuple[str, list[str]]:
    """One file's schema as JSON, and why it cannot be read as articles without loss.

    Besides the columns' types, values are checked where the file's type is
    wider than the declared one.
    """
    try:
        df = spark.read.parquet(path)
        problems = schema_problems(df.schema)
        if problems:
            return df.schema.json(), problems
        for name, values in (("keywords", F.map_values("keywords")), ("timestamp", F.array("timestamp"))):
            if "bigint" in df.schema[name].dataType.simpleString():
                too_wide = F.exists(values, lambda v: v != F.coalesce(v.try_cast("int"), F.lit(0)))
                if df.where(too_wide).limit(1).count():
                    problems.append(f"column {name} has a value outside the range of int")
    except (PySparkException, Py4JJavaError) as error:
        return "", [f"unreadable: {type(error).__name__}"]
    return df.schema.json(), problems


def read_conforming(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, dict[str, str]]:
    """The rows of all files that can be read as articles, and why each other file cannot.

    Files are grouped by their schema, so the plan grows with the number of
    schemas, not of files.
    """
    with ThreadPoolExecutor(CHECKS_AT_ONCE) as pool:
        checked = list(pool.map(lambda path: check_file(spark, path), paths))
    by_schema: dict[str, list[str]] = {}
    rejected: dict[str, str] = {}
    for path, (schema, problems) in zip(paths, checked, strict=True):
        if problems:
            rejected[path] = ", ".join(problems)
        else:
            by_schema.setdefault(schema, []).append(path)
    rows = spark.createDataFrame([], NEWS_SCHEMA)
    for group in by_schema.values():
        rows = rows.unionByName(conform_news(spark.read.parquet(*group)))
    return rows, rejected


def listed_files(spark: SparkSession, path: str) -> list[str]:
    """All data files of a file or folder, whatever their names and contents."""
    return sorted(spark.read.format("binaryFile").load(path).inputFiles())


def conform_news(df: DataFrame) -> DataFrame:
    """Cast an article frame whose schema passed ``schema_problems`` to the declared one.

    A month that is no number becomes null; a count that doesn't fit is an error.
    """
    columns = []
    for field in NEWS_SCHEMA.fields:
        column = F.col(field.name)
        if df.schema[field.name].dataType == T.StringType() != field.dataType:
            column = column.try_cast(field.dataType)
        elif df.schema[field.name].dataType != field.dataType:
            column = column.cast(field.dataType)
        columns.append(column.alias(field.name))
    return df.select(*columns)


def scan_news(spark: SparkSession, path: str, cache: bool = False) -> DataFrame:
    """Load the article table, check its schema and return the declared columns.

    Extra columns are ignored. A ``timestamp`` stored as a string is cast to
    int. With ``cache`` the frame is persisted for several later questions.
    """
    df = spark.read.parquet(path)
    problems = schema_problems(df.schema)
    if problems:
        raise SchemaMismatch({path: ", ".join(problems)})
    df = conform_news(df)
    if cache:
        df = df.persist()
    return df


def scan_requests(spark: SparkSession, path: str) -> DataFrame:
    """Load the request log with its declared columns."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REQUESTS_SCHEMA.fields])


def scan_topics(spark: SparkSession, path: str) -> DataFrame:
    """Load a topics table (one ``query`` column of raw spellings)."""
    return spark.read.parquet(path).select(F.col("query").cast("string").alias("query"))


def scan_stems(spark: SparkSession, path: str) -> DataFrame:
    """Load the ordered publisher stems."""
    df = spark.read.parquet(path)
    return df.select(
        F.col("position").cast("int").alias("position"), F.col("stem").cast("string").alias("stem")
    )
