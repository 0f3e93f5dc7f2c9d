"""End-to-end migration jobs, each defined as a job spec and run with ``migrate``.

In addition to ``target``, each job writes ``quarantine``, ``ledger``, ``audit``, ``summary`` and ``checkpoints`` to
``out``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from recordlift.functions.json_values import as_string
from recordlift.jobs.apis import CONTACTS_ENDPOINT
from recordlift.jobs.files import select_landed_files
from recordlift.jobs.mapping import contact_source_spec, read_contacts
from recordlift.jobs.syncing import DEFAULT_DEPARTMENT, PROFILE
from recordlift.operators.changes import with_digests
from recordlift.operators.consolidation import consolidate, stack_sources
from recordlift.operators.keyed import get_latest_rows
from recordlift.operators.records import Records
from recordlift.operators.sync import MISSING_KEY_ERROR
from recordlift.operators.transforms import apply_chain
from recordlift.plans.job_state import JobState
from recordlift.plans.migration import migrate, validate
from recordlift.sources.delimited import read_files
from recordlift.storage import OutputFolder, materialize
from recordlift.tables import read_distinct, read_table

# Drop the sensitive columns of an employee export first so that no downstream step can leak them.
EMPLOYEE_CSV_STEPS = [
    {
        "type": "field_filter",
        "mode": "remove",
        "fields": ["Internal ID", "Password Hash"],
    },
    {
        "type": "field_mapper",
        "fields": [
            {"source": "Full Name", "target": "full_name", "required": True},
            {"source": "Email", "target": "email", "required": True},
            {
                "source": "Department",
                "target": "department",
                "default": DEFAULT_DEPARTMENT,
            },
            {"source": "Position", "target": "job_title"},
            {"source": "Start Date", "target": "start_date"},
        ],
    },
]
NAME_AND_EMAIL = [
    {"source": "name", "target": "full_name", "required": True},
    {"source": "email", "target": "email", "required": True},
]
CONTACT_MAPPING = [
    {"source": "id", "target": "contact_id"},
    *NAME_AND_EMAIL,
    {"source": "phone", "target": "phone"},
    {"source": "status", "target": "status", "default": "active"},
]
CONTACT_BATCH_SIZE = 50
PERSON_FIELDS = ("email", "full_name", "department", "phone")


def migrate_employees_csv(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Map employee CSV exports and upsert them by email. Each file is parsed in full or rejected.

    Returns the updated target table with the sync action for each row.
    """
    outputs = OutputFolder(spark, "employees-csv", out)
    existing_employees = read_table(spark, data_dir, "target_employees")
    spec = {
        "job": {"id": "import-employees", "name": "Import employees from CSV exports"},
        "source": {
            "type": "csv",
            "files": select_landed_files(
                read_table(spark, data_dir, "csv_files"), "feed = 'employees'"
            ),
        },
        "transform": EMPLOYEE_CSV_STEPS,
        "target": {
            "type": "table",
            "path": outputs("target").path,
            "initial": existing_employees,
            "options": {"batch_size": 100},
        },
        "sync": {
            "mode": "incremental",
            "incremental": {"key_field": "email", "conflict": "update"},
        },
        "state_dir": outputs.path,
    }
    return migrate(spark, spec).sink.table.selectExpr(
        "job_id", "email", *PROFILE, "sync_outcome AS action"
    )


def migrate_simple_csv(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run a minimal CSV import with default settings. Each job's latest valid file overwrites its records."""
    outputs = OutputFolder(spark, "people-csv", out)
    spec = {
        "job": {"id": "import-people", "name": "Import people from CSV files"},
        "source": {
            "type": "csv",
            "files": select_landed_files(
                read_table(spark, data_dir, "csv_files"), "feed = 'people'"
            ),
        },
        "mapping": {
            "fields": [*NAME_AND_EMAIL, {"source": "department", "target": "dept_id"}]
        },
        "target": {"type": "table", "path": outputs("target").path},
        "state_dir": outputs.path,
    }
    people = migrate(spark, spec).sink.table
    return people.select(
        "job_id",
        "source_line",
        "file_id",
        "full_name",
        "email",
        "dept_id",
        "batch_number",
    )


def migrate_contacts_api(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Import contacts from unpaginated APIs. Each job's latest valid response overwrites its records."""
    outputs = OutputFolder(spark, "contacts-api", out)
    target_fields = ["full_name", "email", "phone", "company"]
    company_mapping = {"source": "company.name", "target": "company", "path": True}
    spec = {
        "job": {"id": "import-contacts", "name": "Import contacts from an API"},
        "source": {
            "type": "rest_api",
            "url": CONTACTS_ENDPOINT.url,
            "responses": read_table(spark, data_dir, "api_pages"),
        },
        "mapping": {
            "fields": [
                *NAME_AND_EMAIL,
                {"source": "phone", "target": "phone"},
                company_mapping,
            ]
        },
        "transform": [
            {"type": "field_filter", "mode": "keep", "fields": target_fields},
            {"type": "as_text"},
        ],
        "target": {
            "type": "table",
            "path": outputs("target").path,
            "options": {"batch_size": CONTACT_BATCH_SIZE},
        },
        "sync": {"mode": "full"},
        "state_dir": outputs.path,
    }
    return migrate(spark, spec).sink.table.select(
        "job_id", "element_index", "fetch_id", *target_fields, "batch_number"
    )


def migrate_paged_api(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Read APIs with offset pagination and upsert the contacts from all complete pulls by ID."""
    outputs = OutputFolder(spark, "contacts-paged", out)
    spec = {
        "job": {"id": "sync-contacts", "name": "Sync contacts from a paged API"},
        "source": {
            "type": "rest_api",
            "url": CONTACTS_ENDPOINT.url,
            "pagination": {
                "type": "offset",
                "limit_param": "limit",
                "offset_param": "offset",
                "response_path": "data",
            },
            "responses": read_table(spark, data_dir, "api_pages"),
        },
        "mapping": {"fields": CONTACT_MAPPING},
        "transform": [{"type": "as_text"}],
        "target": {"type": "table", "path": outputs("target").path},
        "sync": {
            "mode": "incremental",
            "incremental": {"key_field": "contact_id", "conflict": "update"},
        },
        "state_dir": outputs.path,
    }
    contacts = migrate(spark, spec).sink.table
    return contacts.select(
        "job_id",
        "contact_id",
        "full_name",
        "email",
        "phone",
        "status",
        "pull_id",
        "source_offset",
    )


def migrate_dry_run(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Dry-run the contact import and summarize passing, failing and defaulted records and batches per job."""
    outputs = OutputFolder(spark, "contacts-preview", out)
    spec = {
        "job": {"id": "import-contacts", "name": "Import stored contacts"},
        "source": contact_source_spec(spark, data_dir),
        "mapping": {"fields": CONTACT_MAPPING},
        "target": {
            "type": "table",
            "path": outputs("target").path,
            "options": {"batch_size": CONTACT_BATCH_SIZE},
        },
        "state_dir": outputs.path,
    }
    return migrate(spark, spec, dry_run=True).summary()


def migrate_changed_contacts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load only new or changed contacts and return them with their batch numbers.

    The first run seeds its state from the ``sync_state`` table. Changes to unmapped fields are ignored.
    """
    outputs = OutputFolder(spark, "changed-contacts", out)
    incremental = {
        "key_field": "contact_id",
        "conflict": "update",
        "state_file": outputs("sync_state").path,
    }
    migration = validate(
        {
            "job": {"id": "send-changes", "name": "Send new and changed contacts"},
            "source": contact_source_spec(spark, data_dir),
            "mapping": {"fields": CONTACT_MAPPING},
            "transform": [{"type": "as_text"}],
            "target": {
                "type": "folder",
                "path": outputs("target").path,
                "options": {"batch_size": CONTACT_BATCH_SIZE},
            },
            "sync": {"mode": "incremental", "incremental": incremental},
            "state_dir": outputs.path,
        }
    )
    if not outputs("sync_state").commits():
        latest_state = get_latest_rows(
            read_table(spark, data_dir, "sync_state"),
            ["job_id", "record_key"],
            ["state_id"],
        )
        synced_records = apply_chain(
            Records.from_json(
                latest_state.withColumnRenamed("record_key", "saved_key")
            ),
            migration.transformers,
        )
        digests = with_digests(synced_records.passing(), "contact_id").frame.where(
            "record_key = saved_key"
        )
        JobState.of(spark, migration.spec).note_loaded(digests)
    return (
        migration.run(spark)
        .records.passing()
        .frame.select("job_id", "record_id", "fields.*", "batch_number")
    )


def consolidate_sources(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge people from table, CSV and API sources, in descending priority, into one record per email.

    Writes the result to ``people``. Unreadable input and records without an email go to ``quarantine``.
    """
    employees = Records.from_table(
        read_distinct(spark, data_dir, "employee_rows"), ["row_id"]
    )
    csv_records = read_files(
        select_landed_files(read_table(spark, data_dir, "csv_files"), "feed = 'people'")
    )
    sources = {
        "table": (
            _map_to_person(employees, full_name="full_name", department="department"),
            ["row_id"],
        ),
        "csv": (
            _map_to_person(csv_records, full_name="name", department="department"),
            ["file_id", "source_line"],
        ),
        "api": (
            _map_to_person(
                read_contacts(spark, data_dir), full_name="name", phone="phone"
            ),
            ["record_id"],
        ),
    }
    people = stack_sources(sources).reject(
        F.when(F.isnull("fields.email"), MISSING_KEY_ERROR)
    )
    people = Records(materialize(people.frame, "people"))
    committed = OutputFolder(spark, "consolidation", out).commit(
        people=consolidate(people, "email", priority=list(sources)),
        quarantine=people.failures(),
    )
    return committed["people"]


def _map_to_person(records: Records, **source_fields: str) -> Records:
    """Map a source to ``PERSON_FIELDS``, treating empty strings and non-string JSON values as null."""
    source_fields["email"] = "email"

    def map_field(target_field: str) -> Column:
        if target_field not in source_fields:
            return F.expr("string(NULL)")
        value = records.fields.get(source_fields[target_field])
        return F.nullif(
            (
                as_string(value.column)
                if isinstance(value.data_type, VariantType)
                else value.column
            ),
            F.lit(""),
        )

    return records.with_fields(
        F.struct(*[map_field(name).alias(name) for name in PERSON_FIELDS])
    )
