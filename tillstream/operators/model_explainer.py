"""An explainer that generates text with a user-supplied language model. No model ships with this package.

The model is prompted once per combination of reason, risk level, channel and category, and Spark substitutes
each order's values into the response. Inference cost therefore does not grow with the number of anomalies,
the model cannot misstate those values, and it never sees an individual order or customer.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.text import fill_template
from tillstream.operators.explainers import format_anomaly_fields, explain_by_template
from tillstream.operators.lookups import join_lookup
from tillstream.sources.workspace import materialize

# Returns one response per prompt, in order, with None for any prompt it cannot answer.
Model = Callable[[Sequence[str]], Sequence[str | None]]

PROMPT_TEMPLATE = (
    "A {category} order on the {sales_channel} channel was flagged for {anomaly_reason} at {risk_level} risk. "
    'Answer with one JSON object. Its key "explanation" tells a shop manager in two sentences what happened, '
    'and its key "action" what to do. Write <order_id>, <quantity> and <order_amount> for those values.'
)
# Substitute the order ID last, because it is free text that might itself contain a placeholder.
_PLACEHOLDERS = ("quantity", "order_amount", "order_id")


@dataclass(frozen=True)
class ModelExplainer:
    """An `Explainer` that calls `load_model` once per task. Rows without a valid response fall back to template text."""

    provider: str
    load_model: Callable[[], Model]
    prompts_per_call: int = 16
    parallel_calls: int = 4

    def __call__(self, scored_anomalies: DataFrame) -> DataFrame:
        with_prompts = explain_by_template(scored_anomalies).withColumn(
            "prompt", fill_template(PROMPT_TEMPLATE, **format_anomaly_fields())
        )
        # Materialize the responses so that downstream task retries cannot call the model again or change the results.
        responses = materialize(
            self._ask(with_prompts.select("prompt").distinct()), "model-answers"
        )
        has_response = F.col("answer").isNotNull()
        model_columns = {
            "anomaly_explanation": _fill_placeholders(F.col("answer.explanation")),
            "recommended_action": _fill_placeholders(F.col("answer.action")),
            "model_provider": F.lit(self.provider),
        }
        return (
            join_lookup(with_prompts, responses, ["prompt"], "left")
            .withColumns(
                {
                    name: F.when(has_response, text).otherwise(F.col(name))
                    for name, text in model_columns.items()
                }
            )
            .drop("prompt", "answer")
        )

    def _ask(self, prompts: DataFrame) -> DataFrame:
        load_model = self.load_model
        batch_size = self.prompts_per_call

        def run_inference(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = None
            for batch in batches:
                model = model or load_model()
                for start in range(0, batch.num_rows, batch_size):
                    prompt_batch = batch.slice(start, batch_size)
                    yield prompt_batch.append_column(
                        "reply",
                        pa.array(
                            model(prompt_batch["prompt"].to_pylist()), pa.string()
                        ),
                    )

        raw_responses = prompts.repartition(self.parallel_calls, "prompt").mapInArrow(
            run_inference, "prompt string, reply string"
        )
        responses = raw_responses.select(
            "prompt",
            F.from_json("reply", "explanation string, action string").alias("answer"),
        )
        return responses.filter(
            "trim(answer.explanation) != '' AND trim(answer.action) != ''"
        )


def _fill_placeholders(text: Column) -> Column:
    formatted_fields = format_anomaly_fields()
    for name in _PLACEHOLDERS:
        text = F.replace(text, F.lit(f"<{name}>"), formatted_fields[name])
    return text
