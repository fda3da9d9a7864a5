"""Entry points that train and apply the models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ticketlake.models import forecast, predictors, recommend, topics
from ticketlake.plans.folder import silver_rows
from ticketlake.scratch import new_scratch_path
from ticketlake.sources.tables import load_table


def predict_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ticket's subject from its title."""
    return predictors.predict_subject(
        load_table(spark, data_dir, "bronze_tickets"), new_scratch_path(spark, "model")
    )


def predict_deadline_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ticket's risk of missing its deadline, as of opening time."""
    return predictors.predict_deadline_breach(
        load_table(spark, data_dir, "bronze_tickets"), new_scratch_path(spark, "model")
    )


def predict_resolution_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ticket's hours to resolution, as of opening time."""
    return predictors.predict_resolution_time(
        load_table(spark, data_dir, "bronze_tickets"), new_scratch_path(spark, "model")
    )


def predict_low_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of a low rating from each rating comment."""
    return predictors.predict_low_rating(
        load_table(spark, data_dir, "bronze_tickets"), new_scratch_path(spark, "model")
    )


def recommend_supporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five supporters for each assignee."""
    return recommend.recommend_supporters(silver_rows(spark, data_dir))


def forecast_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of daily new tickets per department."""
    return forecast.forecast_daily_volume(load_table(spark, data_dir, "bronze_tickets"))


def title_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic of each ticket's title, with the topic's top words."""
    return topics.assign_title_topics(load_table(spark, data_dir, "bronze_tickets"))
