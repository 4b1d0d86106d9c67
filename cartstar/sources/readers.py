"""Validated readers for the raw sources and the exchange-rate lookup.

A source is read with its declared schema, never an inferred one. Before
reading, the file's own schema (taken from Parquet footers, no data scan) is
checked against the declaration: a missing column or a type that cannot be
read as declared stops the job with an error naming the table and column.
Extra columns in the file are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cartstar.sources.schemas import SOURCES, narrow


class SchemaMismatch(ValueError):
    """A source file does not conform to its declared schema."""


# Parquet physical types that Spark reads losslessly as a wider declared type.
_WIDENINGS = {
    (T.IntegerType, T.LongType),
    (T.ShortType, T.LongType),
    (T.ByteType, T.LongType),
    (T.ShortType, T.IntegerType),
    (T.ByteType, T.IntegerType),
    (T.FloatType, T.DoubleType),
}


def source_path(source_dir: str, name: str) -> str:
    """A source is ``<dir>/<name>.parquet``: one file or a folder of part files."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def _check(table: str, column: str, declared: T.DataType, actual: T.DataType) -> None:
    if isinstance(declared, T.StructType):
        if not isinstance(actual, T.StructType):
            raise SchemaMismatch(f"{table}.{column}: expected a struct, found {actual.simpleString()}")
        present = {f.name: f.dataType for f in actual.fields}
        for field in declared.fields:
            name = f"{column}.{field.name}" if column else field.name
            if field.name not in present:
                raise SchemaMismatch(f"{table}.{name}: column is missing")
            _check(table, name, field.dataType, present[field.name])
        return
    if isinstance(declared, T.ArrayType):
        if not isinstance(actual, T.ArrayType):
            raise SchemaMismatch(f"{table}.{column}: expected an array, found {actual.simpleString()}")
        _check(table, column + "[]", declared.elementType, actual.elementType)
        return
    if isinstance(declared, T.DecimalType):
        ok = isinstance(actual, T.DecimalType) and actual.scale == declared.scale \
            and actual.precision <= declared.precision
        if not ok:
            raise SchemaMismatch(
                f"{table}.{column}: expected {declared.simpleString()}, found {actual.simpleString()}")
        return
    if type(declared) is type(actual) or (type(actual), type(declared)) in _WIDENINGS:
        return
    raise SchemaMismatch(
        f"{table}.{column}: expected {declared.simpleString()}, found {actual.simpleString()}")


# Sources already checked in this process, by path and file fingerprint.
_VALIDATED: set[tuple[str, str]] = set()


def validate(spark: SparkSession, path: str, table: str, declared: T.StructType) -> None:
    """Compare a file's footer schema with the declaration; raise on mismatch.

    A source is checked once per version of its files: the check is skipped
    when the same files (path, length, modification time) passed before.
    """
    from cartstar.sources.store import fingerprint_paths
    key = (path, fingerprint_paths(spark, [path]))
    if key in _VALIDATED:
        return
    actual = spark.read.parquet(path).schema
    _check(table, "", declared, actual)
    _VALIDATED.add(key)


def read_source(spark: SparkSession, source_dir: str, name: str,
                columns: list[str] | None = None, check: bool = True) -> DataFrame:
    """Scan a declared source.

    ``columns`` narrows the read schema to the listed top-level columns and
    ``a.b`` nested fields, so the Parquet scan reads only what a job uses.
    """
    declared = SOURCES[name]
    path = source_path(source_dir, name)
    if check:
        validate(spark, path, name, declared)
    schema = narrow(declared, columns) if columns else declared
    return spark.read.schema(schema).parquet(path)


def read_lookup_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a UTF-8 CSV lookup with a header, byte-exact.

    Whitespace is kept on both ends: exchange-rate codes such as ``' din.'``
    differ from ``'din.'`` only by a leading space.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("encoding", "UTF-8")
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(path))


def read_table(spark: SparkSession, qualified_name: str) -> DataFrame:
    """Scan a catalog table by its (up to three-part) name, e.g. ``shop.raw.summary``."""
    return spark.table(qualified_name)
