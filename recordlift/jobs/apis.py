"""Jobs that process ``api_pages``, the table of stored source API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordlift.operators.keyed import join_lookup
from recordlift.operators.records import Records
from recordlift.operators.transforms import FieldMap, FieldMapper, fields_as_text
from recordlift.sources.pages import (
    locate_by_default,
    locate_by_path,
    page_records,
    parse_pages,
    find_duplicate_records,
    with_element_counts,
    with_next_cursor,
)
from recordlift.sources.paging import (
    Api,
    Endpoint,
    Paging,
    Pulls,
    StoredResponses,
    extract_paged,
    with_last_request,
)
from recordlift.storage import OutputFolder
from recordlift.tables import read_table

CONTACTS_ENDPOINT = Endpoint(
    "https://contacts.example/contacts",
    "GET",
    {"Accept": "application/json"},
    {"sort": "id"},
)
OFFSET_PAGING = Paging("offset", offset_param="offset", response_path="data")
PAGE_NUMBER_PAGING = Paging("page", page_param="page", response_path="data")
CURSOR_PAGING = Paging(
    "cursor", cursor_param="cursor", response_path="data", next_cursor_path="next"
)

PAGED_CONDITION = "paging != 'none'"
CONTACT_ID_MAPPER = FieldMapper(
    [FieldMap("id", "contact_id"), FieldMap("email", "email")]
)


def map_contact_ids(records: Records) -> DataFrame:
    """Return the metadata of valid records along with ``contact_id`` and ``email`` as text."""
    return fields_as_text(CONTACT_ID_MAPPER(records.passing())).to_table()


def api_page_records(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Extract records from each page independently. The ``dropped`` output counts non-object elements per page."""
    pages = with_element_counts(
        locate_by_path(read_table(spark, data_dir, "api_pages").where(PAGED_CONDITION))
    )
    records = page_records(pages, ["fetch_id", "pull_id", "dropped_count"])
    enriched = records.with_metadata(
        field_names=records.fields.names(), record_json=records.fields.json()
    )
    contacts = fields_as_text(CONTACT_ID_MAPPER(enriched)).stored()
    dropped = contacts.frame.where(
        "dropped_count > 0 AND coalesce(object_index, 0) = 0"
    )
    OutputFolder(spark, "page-records", out)("dropped").commit(
        dropped.select("fetch_id", "pull_id", "dropped_count")
    )
    return contacts.to_table().select(
        "fetch_id",
        "element_index",
        "pull_id",
        "contact_id",
        "email",
        "field_names",
        "record_json",
    )


def api_page_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paginated responses that yield no record array, with the error for each."""
    pages = locate_by_path(
        read_table(spark, data_dir, "api_pages").where(PAGED_CONDITION)
    )
    return pages.where("error IS NOT NULL").select("fetch_id", "pull_id", "error")


def api_default_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the records in each unpaginated response, and count its records and dropped elements."""
    pages = locate_by_default(
        read_table(spark, data_dir, "api_pages").where("paging = 'none'")
    )
    return with_element_counts(pages).select(
        "fetch_id", "outcome", "record_count", "dropped_count"
    )


def api_offset_paging(
    spark: SparkSession, data_dir: str, out: str | None = None, api: Api | None = None
) -> DataFrame:
    """Report the progress and completion status of each offset-paginated pull."""
    report = _extract_pages(spark, data_dir, out, api, OFFSET_PAGING).report
    return report.selectExpr(
        "pull_id",
        "outcome",
        "bigint(last_request) AS last_request",
        "good_pages",
        "record_count",
    )


def api_page_number_paging(
    spark: SparkSession, data_dir: str, out: str | None = None, api: Api | None = None
) -> DataFrame:
    """Return the records from all completed pulls that use page-number pagination."""
    contacts = map_contact_ids(
        _extract_pages(spark, data_dir, out, api, PAGE_NUMBER_PAGING).records()
    )
    return contacts.selectExpr(
        "pull_id", "pull_index AS record_index", "source_page", "contact_id", "email"
    )


def api_cursor_paging(
    spark: SparkSession, data_dir: str, out: str | None = None, api: Api | None = None
) -> DataFrame:
    """Return the records from all completed pulls that use cursor pagination."""
    contacts = map_contact_ids(
        _extract_pages(spark, data_dir, out, api, CURSOR_PAGING).records()
    )
    return contacts.selectExpr(
        "pull_id",
        "pull_index AS record_index",
        "page_number",
        "source_cursor",
        "contact_id",
    )


def api_next_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's next cursor and whether it is pending, i.e. the resume point for an interrupted pull."""
    pages = read_table(spark, data_dir, "api_pages")
    cursors = with_next_cursor(parse_pages(pages.where("paging = 'cursor'"))).select(
        "fetch_id", "pull_id", "next_cursor"
    )
    fetched_cursors = pages.where("http_status BETWEEN 200 AND 299").selectExpr(
        "pull_id", "req_cursor AS next_cursor", "true AS fetched"
    )
    return join_lookup(
        cursors, fetched_cursors.distinct(), ["pull_id", "next_cursor"]
    ).selectExpr(
        "fetch_id",
        "pull_id",
        "next_cursor",
        "(next_cursor != '' AND fetched IS NULL) IS TRUE AS is_pending",
    )


def api_paging_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate contacts within each pull, with their occurrence, page and version counts."""
    duplicates = find_duplicate_records(
        read_table(spark, data_dir, "api_pages").where(PAGED_CONDITION), "id"
    )
    return duplicates.withColumnRenamed("record_key", "contact_id")


def _extract_pages(
    spark: SparkSession, data_dir: str, out: str | None, api: Api | None, paging: Paging
) -> Pulls:
    """Paginate through ``api``, defaulting to the stored responses. Write each failed pull to the ``failed_pulls``
    output with its failure reason and last request."""
    pulls = extract_paged(
        api or StoredResponses(read_table(spark, data_dir, "api_pages")),
        CONTACTS_ENDPOINT,
        paging,
    )
    failed_pulls = with_last_request(pulls.failed(), CONTACTS_ENDPOINT, paging)
    OutputFolder(spark, f"{paging.kind}-pulls", out)("failed_pulls").commit(
        failed_pulls
    )
    return pulls
