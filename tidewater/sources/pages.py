"""Landed API responses (``api_pages``) and the repository records they hold.

Each row is one HTTP response: ``(page_id, fetch_id, org, page_no, fetched_at,
status, body)``. A usable response has status 200 and a body that is a JSON
array; its elements are repository records. Bodies are parsed on the
executors with ``from_json`` against a declared record schema, so no schema
inference pass is needed and nothing goes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)

OWNER_TYPE = StructType(
    [
        StructField("login", StringType()),
        StructField("id", LongType()),
        StructField("type", StringType()),
        StructField("site_admin", BooleanType()),
    ]
)
LICENSE_TYPE = StructType(
    [
        StructField("key", StringType()),
        StructField("name", StringType()),
        StructField("spdx_id", StringType()),
    ]
)
PERMISSIONS_TYPE = StructType(
    [
        StructField("admin", BooleanType()),
        StructField("push", BooleanType()),
        StructField("pull", BooleanType()),
    ]
)

# One repository record as the organisation-repositories endpoint returns it.
# Times stay strings here; they are typed after parsing (offsets honoured).
RECORD_TYPE = StructType(
    [
        StructField("id", LongType()),
        StructField("node_id", StringType()),
        StructField("name", StringType()),
        StructField("full_name", StringType()),
        StructField("private", BooleanType()),
        StructField("owner", OWNER_TYPE),
        StructField("html_url", StringType()),
        StructField("description", StringType()),
        StructField("fork", BooleanType()),
        StructField("created_at", StringType()),
        StructField("updated_at", StringType()),
        StructField("pushed_at", StringType()),
        StructField("homepage", StringType()),
        StructField("size", LongType()),
        StructField("stargazers_count", LongType()),
        StructField("watchers_count", LongType()),
        StructField("language", StringType()),
        StructField("forks_count", LongType()),
        StructField("archived", BooleanType()),
        StructField("mirror_url", StringType()),
        StructField("open_issues_count", LongType()),
        StructField("topics", ArrayType(StringType())),
        StructField("visibility", StringType()),
        StructField("forks", LongType()),
        StructField("default_branch", StringType()),
        StructField("permissions", PERMISSIONS_TYPE),
        StructField("license", LICENSE_TYPE),
    ]
)
#: Enough of a record to tell that it is an object.
ID_TYPE = StructType([StructField("id", StringType())])

PAGE_KEYS = ("page_id", "fetch_id", "org", "page_no", "fetched_at", "status")


def page_records(body: str | Column = "body", record_type: StructType = RECORD_TYPE) -> Column:
    """The records of a body that is a JSON array of objects and nothing else; NULL for any other body.

    The whole text must be valid JSON. One element that is not an object makes
    the page unusable, so its walk is rejected instead of losing records. The
    text is parsed once, for the check and the records.
    """
    # The parser stops after the first value, so the text is read as one of two elements, the second an empty array.
    whole = F.from_json(
        F.concat(F.lit("["), F.col(body) if isinstance(body, str) else body, F.lit(",[]]")), ArrayType(ArrayType(record_type)),
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    # As a function's argument the parsed value is used several times but made once.
    return F.transform(
        F.array(whole), lambda w: F.when((F.size(w) == 2) & F.forall(F.get(w, F.lit(0)), lambda r: r.isNotNull()), F.get(w, F.lit(0)))
    )[0]


def array_length(body: str | Column = "body") -> Column:
    """Records in a usable body, see :func:`page_records`; NULL for any other."""
    records = page_records(body, ID_TYPE)
    return F.transform(F.array(records), lambda r: F.when(r.isNotNull(), F.size(r)))[0]


def is_usable(status: str = "status", body: str = "body") -> Column:
    """Status 200 with a JSON-array body (an empty array ends a walk)."""
    return (F.col(status) == 200) & array_length(body).isNotNull()


def page_index(pages: DataFrame) -> DataFrame:
    """Page metadata without the body: usable flag and record count.

    Walk decisions read this index only, never the typed records.
    """
    n = array_length("body")
    return pages.select(
        *PAGE_KEYS,
        ((F.col("status") == 200) & n.isNotNull()).alias("usable"),
        F.when(F.col("status") == 200, n).cast("int").alias("n_records"),
        F.length("body").cast("int").alias("body_chars"),
    )


def parsed_records(pages: DataFrame, extra: bool = False) -> DataFrame:
    """One row per record of every usable page: page keys, ``position``, ``rec``.

    With ``extra``, also the fields that :data:`RECORD_TYPE` does not know, by name:
    text as it is, anything else as JSON. No deduplication: repeated pages,
    shifted records and pages after an empty array all contribute.
    """
    answered = pages.filter("status = 200")
    if extra:
        both = F.arrays_zip(page_records().alias("rec"), F.from_json("body", "array<map<string,string>>").alias("extra"))
        known = [f.name for f in RECORD_TYPE]
        return answered.select(*PAGE_KEYS, F.posexplode(both).alias("position", "both")).select(
            *PAGE_KEYS, "position", F.col("both.rec").alias("rec"),
            F.map_filter("both.extra", lambda name, value: ~name.isin(known) & value.isNotNull()).alias("extra"),
        )
    return answered.select(*PAGE_KEYS, F.posexplode(page_records()).alias("position", "rec"))
