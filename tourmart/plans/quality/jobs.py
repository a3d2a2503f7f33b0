"""Entry points for profiling, validating and cleansing the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tourmart.operators.sizing import limit_task_size
from tourmart.plans.quality import duplicates, references, spellings
from tourmart.plans.quality.profile import profile_columns
from tourmart.sources.files import ClusterPath
from tourmart.sources.outputs import OutputFolder
from tourmart.sources.scratch import keeps_only_result, materialize, scratch_scope
from tourmart.sources.tables import read_table, read_tables


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile every column of the six tables for missing values, duplicates and skew."""
    tables = read_tables(spark, tables_dir)
    with limit_task_size(*tables.values()):
        return materialize(profile_columns(tables).drop("text_bytes"), "profile")


def referential_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count orphaned and ambiguous foreign key references between the tables."""
    tables = read_tables(
        spark, tables_dir, "providers", "services", "bookings", "tourists"
    )
    return references.check_foreign_keys(tables)


def booking_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile each provider's demographic report totals with its booking count."""
    tables = read_tables(spark, tables_dir, "services", "bookings", "tourists")
    with limit_task_size(*tables.values()):
        return materialize(references.booking_fanout(**tables), "fanout")


def provider_id_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find providers whose services the ranking and dashboard attribute to different companies."""
    tables = read_tables(spark, tables_dir, "providers", "services")
    return references.provider_id_mismatch(**tables)


def dedupe_tourists(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one profile per tourist. Rows with a null id are written to a separate table."""
    tourists = read_table(spark, tables_dir, "tourists")
    outputs = {
        "tourists": duplicates.merge_profiles(tourists),
        "without_id": tourists.filter(col("idTurista").isNull()),
    }
    return OutputFolder(spark, output_dir).publish(outputs).read("tourists")


@keeps_only_result
def similar_company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find company names that differ by one typo, which splits reports grouped by name."""
    return duplicates.find_similar_names(read_table(spark, tables_dir, "providers"))


@keeps_only_result
def provider_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group provider ids that belong to the same business, based on shared login accounts."""
    return duplicates.resolve_provider_identities(
        read_table(spark, tables_dir, "providers")
    )


def tourists_by_nationality_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count tourists per country, ignoring case and accents."""
    return spellings.count_by_normalized_country(
        read_table(spark, tables_dir, "tourists")
    )


def harmonize_categories(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    aliases_path: str | None = None,
) -> DataFrame:
    """Publish a label for each spelling of gender, country, marital status and booking status.

    ``aliases_path`` points to a Parquet table of ``category``, ``label`` and ``alias``. It defaults
    to ``category_aliases`` in ``tables_dir``, if present. Low-confidence fuzzy matches are
    published as suggestions.
    """
    tables = read_tables(spark, tables_dir, *spellings.CATEGORY_COLUMNS)
    counts = spellings.count_spellings(tables, spellings.CATEGORY_COLUMNS)
    return _publish_labels(
        OutputFolder(spark, output_dir), counts, tables_dir, aliases_path
    )


def harmonize_tables(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    aliases_path: str | None = None,
    apply_suggestions: bool = False,
) -> DataFrame:
    """Publish the six tables with canonical category labels and return the row count per label.

    Any report can then be run on the output folder.
    """
    output = OutputFolder(spark, output_dir)
    tables = read_tables(spark, tables_dir, all_columns=True)
    labels = harmonize_categories(spark, tables_dir, output.path, aliases_path)
    for name, categories in spellings.CATEGORY_COLUMNS.items():
        tables[name] = spellings.relabel(
            tables[name], labels, categories, apply_suggestions
        )
    output.publish(tables)
    published = {name: output.read(name) for name in tables}
    return spellings.count_spellings(published, spellings.CATEGORY_COLUMNS)


def harmonize_guest_forms(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    aliases_path: str | None = None,
    apply_suggestions: bool = False,
) -> DataFrame:
    """Publish the guest forms with their free-text values mapped to the dashboards' labels."""
    output = OutputFolder(spark, output_dir)
    forms = read_table(spark, tables_dir, "guest_forms")
    categories = forms.drop("form_id").columns
    counts = spellings.count_spellings({"forms": forms}, {"forms": categories})
    labels = _publish_labels(output, counts, tables_dir, aliases_path)
    labelled = spellings.relabel(forms, labels, categories, apply_suggestions)
    return output.publish({"guest_forms": labelled}).read("guest_forms")


def _publish_labels(
    output: OutputFolder, counts: DataFrame, tables_dir: str, aliases_path: str | None
) -> DataFrame:
    spark = output.spark
    path = aliases_path or f"{tables_dir}/category_aliases.parquet"
    has_aliases = aliases_path or ClusterPath(spark, path).exists()
    aliases = spark.read.parquet(path) if has_aliases else None
    with scratch_scope(spark):
        output.publish({"labels": spellings.assign_category_labels(counts, aliases)})
    return output.read("labels")
