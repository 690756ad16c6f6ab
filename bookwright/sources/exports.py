"""Reader for CSV exports with one directory per company, where the columns and their order vary."""

import csv
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bookwright.functions.keys import COMPANY
from bookwright.functions.parsing import parse_as
from bookwright.functions.types import TEXT, get_column_types, create_empty_df, schema
from bookwright.operators.joins import union_all
from bookwright.sources.files import FileSystem

# Spark's placeholder for an empty value in a partition directory name.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_OPEN_FILES = 16


def read_company_exports(
    spark: SparkSession, directory: str, target_schema: StructType
) -> DataFrame:
    """Read ``<directory>/<company>/*`` into one DataFrame with the target schema plus ``source_relation``.

    Each file starts with a header row, and quoted fields may span lines. Missing columns are filled with
    nulls and extra columns are dropped. A company directory may also be named ``<key>=<company>``.

    Files are grouped by header, so the query plan has one scan per layout regardless of the number of companies.
    """
    files = list(
        map(unquote, spark.read.text(directory, recursiveFileLookup=True).inputFiles())
    )
    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        headers = list(
            pool.map(FileSystem(spark.sparkContext, directory).first_line, files)
        )
    files_by_header = defaultdict(list)
    for file, header in zip(files, headers, strict=True):
        if names := next(csv.reader([header.lstrip("\N{BOM}")], skipinitialspace=True)):
            files_by_header[tuple(name.strip().lower() for name in names)].append(file)
    empty_df = create_empty_df(
        spark, schema(source_relation=TEXT, **get_column_types(target_schema))
    )
    return union_all(
        [
            empty_df,
            *(
                _read_layout(spark, names, files, target_schema)
                for names, files in files_by_header.items()
            ),
        ]
    )


def _read_layout(
    spark: SparkSession,
    header: tuple[str, ...],
    files: list[str],
    target_schema: StructType,
) -> DataFrame:
    raw_columns = [f"cell_{index}" for index in range(len(header))]
    # Escape special characters because Spark treats paths as glob patterns.
    paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", file) for file in files]
    raw_df = spark.read.csv(
        paths,
        schema(**dict.fromkeys(raw_columns, TEXT)),
        header=True,
        multiLine=True,
        escape='"',
    )

    def get_raw_column(name: str) -> Column:
        return (
            F.col(raw_columns[header.index(name)])
            if name in header
            else F.lit(None).cast(TEXT)
        )

    parsed_columns = (
        parse_as(get_raw_column(field.name), field).alias(field.name)
        for field in target_schema
    )
    return raw_df.select(
        _company_from_path(F.col("_metadata.file_path")).alias(COMPANY), *parsed_columns
    )


def _company_from_path(file_path: Column) -> Column:
    """Extract the company from a file URI. Spark double-encodes the value in a ``key=value`` directory name."""

    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    dir_name = percent_decode(F.regexp_extract(file_path, "([^/]*)/[^/]*$", 1))
    partition_value = F.replace(
        percent_decode(F.substring_index(dir_name, "=", -1)), F.lit(_EMPTY_PARTITION)
    )
    return F.when(dir_name.contains("="), partition_value).otherwise(dir_name)
