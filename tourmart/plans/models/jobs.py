"""Entry points for model training. A fifth of the bookings is held out for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from tourmart.plans.models import cancellation, recommendations, segments
from tourmart.plans.models.cancellation import CancellationModel
from tourmart.plans.models.holdout import is_held_out
from tourmart.sources.outputs import OutputFolder
from tourmart.sources.scratch import keeps_only_result, materialize, scratch_scope
from tourmart.sources.tables import read_table, read_tables


@keeps_only_result
def cancellation_model(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and publish the cancellation model, then score the held-out bookings with it."""
    tables = read_tables(spark, tables_dir, "bookings", "services", "tourists")
    examples = materialize(cancellation.examples(tables["bookings"]), "examples")
    feature_tables = cancellation.build_feature_tables(
        tables["services"], tables["tourists"]
    )
    model = cancellation.train(examples.filter(~is_held_out()), feature_tables)
    output = OutputFolder(spark, output_dir).publish(model._asdict())
    published = CancellationModel(*map(output.read, CancellationModel._fields))
    return cancellation.score(published, examples.filter(is_held_out()), feature_tables)


def service_recommendations(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ten recommended active services per tourist, based on the training bookings."""
    bookings, services = read_tables(spark, tables_dir, "bookings", "services").values()
    output = OutputFolder(spark, output_dir)
    with scratch_scope(spark):
        recommended = recommendations.recommend(
            bookings.filter(~is_held_out()), services
        )
        output.publish({"recommendations": recommended})
    return output.read("recommendations")


@keeps_only_result
def interest_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster the distinct interest strings into eight segments of similar searches."""
    return segments.segment(read_table(spark, tables_dir, "searches"))
