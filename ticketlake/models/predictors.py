"""Ticket prediction models that use the features available when a ticket is opened or rated.

Each predictor represents a ticket as a bag of ``tokens`` and fits a linear model with MLlib.
Tickets opened before a cutoff form the training set; later tickets are held out for evaluation.
"""

import dataclasses
from collections.abc import Callable
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.clock import HOUR, MICROSECOND, elapsed, timestamp_literal
from ticketlake.functions.columns import Sql
from ticketlake.functions.text import words
from ticketlake.helpdesk import DEFAULT_AS_OF, finish_time, valid_rating
from ticketlake.schemas import TICKET_KEY
from ticketlake.scratch import materialize_with_metrics

DEFAULT_TRAIN_UNTIL = datetime(2024, 7, 1)

# Tokens are hashed into a fixed number of features, so model size does not grow with the data.
_NUM_FEATURES = 1 << 15
_MAX_LOG_HOURS = 20
_CLASS_TOKEN_WEIGHT = 3
_PRIOR_TICKETS = 25
_WORD_SMOOTHING = 0.01


@dataclasses.dataclass(frozen=True)
class Predictor:
    """Defines how to featurize tickets, fit a model to labelled tickets, and extract its prediction.

    ``untrained`` is the fallback prediction for an empty training set. A regression converges when its loss
    changes by less than ``tolerance``; ``max_iterations`` only guards against non-convergence.
    """

    output: str
    tokens: Callable[[], Sql]
    fit: Callable[[DataFrame, dict], PipelineModel]
    read_output: Callable[[], Column]
    untrained: Sql
    tolerance: float = 1e-5
    max_iterations: int = 1000

    def train_and_score(
        self, labelled: DataFrame, label_col: str, model_path: str
    ) -> DataFrame:
        """Train on the ``is_train`` tickets, save the model to a new path, and score all tickets."""
        columns = [TICKET_KEY, "is_train", label_col]
        examples, metrics = materialize_with_metrics(
            labelled.selectExpr(*columns, f"{self.tokens()} AS tokens"),
            "count_if(is_train) AS training_rows",
        )
        if not metrics["training_rows"]:
            return examples.selectExpr(*columns, f"{self.untrained} AS {self.output}")
        solver = {
            **_regularization_params(metrics["training_rows"]),
            "tol": self.tolerance,
            "maxIter": self.max_iterations,
        }
        model = self.fit(
            examples.filter("is_train").selectExpr("tokens", f"{label_col} AS answer"),
            solver,
        )
        model.save(model_path)
        # Use the saved model: the fitted one would serialize its training summary and the session into tasks.
        return self._apply(model_path, examples)

    def score(self, tickets: DataFrame, model_path: str) -> DataFrame:
        """Score a batch or streaming DataFrame of new tickets with a saved model."""
        return self._apply(
            model_path, tickets.selectExpr(TICKET_KEY, f"{self.tokens()} AS tokens")
        )

    def _apply(self, model_path: str, examples: DataFrame) -> DataFrame:
        scored = PipelineModel.load(model_path).transform(examples)
        return scored.select(
            *examples.drop("tokens").columns, self.read_output().alias(self.output)
        )


def _title_tokens() -> Sql:
    return f"array_distinct({words('titulo')})"


def _comment_tokens() -> Sql:
    return f"array_distinct({words('avaliacaoobservacao')})"


def _opening_tokens() -> Sql:
    """Return the title's words plus one token for each feature available at opening time.

    The few features that categorize a ticket are repeated, so that regularization shrinks them less than the
    high-cardinality words, requesters and units, most of which are noise.
    """

    def encode_features(**features: Sql) -> Sql:
        return (
            "array("
            + ", ".join(
                f"concat_ws('=', '#{name}', {value})"
                for name, value in features.items()
            )
            + ")"
        )

    sla_bucket = (
        "floor(2 * log2(1 + greatest(BIGINT(resolverestipulado - aberto) / 3600, 0)))"
    )
    class_tokens = encode_features(
        type="tipo",
        department="departamento_id",
        subject="assunto_id",
        allowance=sla_bucket,
    )
    context_tokens = encode_features(
        requester="solicitante_id",
        unit="unidade_id",
        day="weekday(DATE(aberto))",
        hour="hour(aberto)",
    )
    return f"concat({_title_tokens()}, {context_tokens}, flatten(array_repeat({class_tokens}, {_CLASS_TOKEN_WEIGHT})))"


def _build_hashing_pipeline(*stages) -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(
                inputCol="tokens", outputCol="features", numFeatures=_NUM_FEATURES
            ),
            *stages,
        ]
    )


def _regularization_params(n_rows: int) -> dict:
    """Return L2 settings that act as a prior worth a fixed number of tickets, which suppresses rare tokens."""
    return {"regParam": _PRIOR_TICKETS / n_rows, "standardization": False}


def _fit_category_classifier(train_df: DataFrame, _: dict) -> PipelineModel:
    pipeline = _build_hashing_pipeline(
        StringIndexer(inputCol="answer", outputCol="label"),
        NaiveBayes(smoothing=_WORD_SMOOTHING),
    )
    hashing_tf, indexer, naive_bayes = pipeline.fit(train_df).stages
    label_converter = IndexToString(
        inputCol="prediction", outputCol="category", labels=indexer.labels
    )
    return PipelineModel([hashing_tf, naive_bayes, label_converter])


def _fit_risk(train_df: DataFrame, solver: dict) -> PipelineModel:
    regression = LogisticRegression(family="binomial", **solver)
    return _build_hashing_pipeline(regression).fit(
        train_df.withColumn("label", F.expr("DOUBLE(answer)"))
    )


def _fit_log_hours(train_df: DataFrame, solver: dict) -> PipelineModel:
    regression = LinearRegression(solver="l-bfgs", **solver)
    return _build_hashing_pipeline(regression).fit(
        train_df.withColumn("label", F.log1p("answer"))
    )


def _predicted_category() -> Column:
    return F.col("category")


def _predicted_risk() -> Column:
    return vector_to_array(F.col("probability"))[1]


def _predicted_hours() -> Column:
    return F.expr(f"expm1(least(greatest(prediction, 0), {_MAX_LOG_HOURS}))")


SUBJECT = Predictor(
    "predicted_assunto_id",
    _title_tokens,
    _fit_category_classifier,
    _predicted_category,
    "STRING(NULL)",
)
DEADLINE_BREACH = Predictor("risk", _opening_tokens, _fit_risk, _predicted_risk, "0.5D")
RESOLUTION_TIME = Predictor(
    "predicted_hours", _opening_tokens, _fit_log_hours, _predicted_hours, "0D"
)
LOW_RATING = Predictor("risk", _comment_tokens, _fit_risk, _predicted_risk, "0.5D")


def predict_subject(
    bronze: DataFrame, model_path: str, train_until: datetime = DEFAULT_TRAIN_UNTIL
) -> DataFrame:
    """Predict each ticket's subject for routing, using naive Bayes on the words of its title."""
    return SUBJECT.train_and_score(
        _mark_training_rows(bronze, "assunto_id", train_until), "assunto_id", model_path
    )


def predict_deadline_breach(
    bronze: DataFrame,
    model_path: str,
    train_until: datetime = DEFAULT_TRAIN_UNTIL,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Predict the risk that a ticket misses its deadline. The label is null for deadlines at or after ``as_of``."""
    deadline = F.col("resolverestipulado")
    finished_at = finish_time()
    breached = F.when(
        deadline < timestamp_literal(as_of),
        finished_at.isNull() | (finished_at > deadline),
    )
    tickets = bronze.dropna(subset=["aberto", "resolverestipulado"]).withColumn(
        "breached", breached
    )
    return DEADLINE_BREACH.train_and_score(
        _mark_training_rows(tickets, "breached", train_until), "breached", model_path
    )


def predict_resolution_time(
    bronze: DataFrame, model_path: str, train_until: datetime = DEFAULT_TRAIN_UNTIL
) -> DataFrame:
    """Predict hours to resolution, fitting on a log scale so that a few slow tickets do not dominate."""
    microseconds = elapsed(F.col("aberto"), F.col("resolvido"), MICROSECOND)
    hours = F.when(F.expr("resolvido >= aberto"), microseconds / (HOUR / MICROSECOND))
    tickets = bronze.filter("aberto IS NOT NULL").withColumn("actual_hours", hours)
    return RESOLUTION_TIME.train_and_score(
        _mark_training_rows(tickets, "actual_hours", train_until),
        "actual_hours",
        model_path,
    )


def predict_low_rating(
    bronze: DataFrame, model_path: str, train_until: datetime = DEFAULT_TRAIN_UNTIL
) -> DataFrame:
    """Predict the risk of a rating of 1 or 2 from each comment, including comments without a rating."""
    tickets = bronze.filter("avaliacaoobservacao != ''").withColumn(
        "is_low", valid_rating() <= 2
    )
    return LOW_RATING.train_and_score(
        _mark_training_rows(tickets, "is_low", train_until), "is_low", model_path
    )


def _mark_training_rows(
    tickets: DataFrame, label_col: str, train_until: datetime
) -> DataFrame:
    return tickets.withColumn(
        "is_train",
        (
            (F.col("aberto") < timestamp_literal(train_until)) & F.isnotnull(label_col)
        ).eqNullSafe(True),
    )
