"""Report token usage, cost and failures from the hosted-model call log."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.core.ordering import add_running_sums

# Price per million tokens for each billed stage.
PRICES = {"topics": Decimal("0.15"), "embedding": Decimal("0.02")}

BATCH_KEY = ("run_id", "call_stage", "batch_no")
TOKEN_FIELDS = ("input_tokens", "output_tokens", "total_tokens")


def get_billed_calls(
    calls: DataFrame, prices: Mapping[str, Decimal] = PRICES
) -> DataFrame:
    """Return the logged calls for billed stages, with a ``failed`` flag and token counts (nulls default to 0)."""
    return calls.where(F.col("call_stage").isin(*prices)).selectExpr(
        "call_id",
        *BATCH_KEY,
        "called_at",
        "error_text IS NOT NULL AS failed",
        *[f"coalesce(token_usage.{name}, 0) AS {name}" for name in TOKEN_FIELDS],
    )


def token_cost(tokens_col: str, prices: Mapping[str, Decimal] = PRICES) -> Column:
    """Return the exact decimal cost of the token count in ``tokens_col``, priced by the row's ``call_stage``."""
    price_cases = " ".join(
        f"WHEN '{stage}' THEN {price / 1_000_000:f}BD"
        for stage, price in prices.items()
    )
    return F.expr(
        f"cast(`{tokens_col}` AS decimal(19, 0)) * CASE call_stage {price_cases} END"
    )


def usage_ledger(calls: DataFrame, prices: Mapping[str, Decimal] = PRICES) -> DataFrame:
    """Aggregate calls, failures, tokens and cost per batch, with running totals per run and stage.

    Logged calls are deduplicated. The cost of each embedding batch is rounded to six decimal places.
    """
    batch_totals = (
        get_billed_calls(calls, prices)
        .distinct()
        .groupBy(*BATCH_KEY)
        .agg(
            F.expr("count(*) AS n_calls"),
            F.expr("count_if(failed) AS n_failed"),
            *[F.expr(f"sum({name}) AS {name}") for name in TOKEN_FIELDS],
        )
        .withColumn("cost", token_cost("total_tokens", prices))
        .withColumn(
            "cost",
            F.expr(
                "if(call_stage = 'embedding', double(round(cost, 6)), double(cost))"
            ),
        )
    )
    # Partition by the upper 16 bits of the 32-bit batch number to cap both block size and block count at 65,536.
    block_id = F.shiftright("batch_no", 16)
    running_totals = add_running_sums(
        batch_totals,
        BATCH_KEY[:2],
        ["batch_no"],
        block_id,
        {"running_tokens": F.col("total_tokens")},
    )
    return running_totals.withColumn(
        "running_cost", token_cost("running_tokens", prices).cast("double")
    )


def unfinished_batches(calls: DataFrame) -> DataFrame:
    """Return the logged batches whose calls all failed, with their attempt count and last error."""
    successful_batches = calls.where("error_text IS NULL").select(*BATCH_KEY).distinct()
    return (
        calls.where("error_text IS NOT NULL")
        .select(*BATCH_KEY, "call_id", "called_at", "error_text")
        .distinct()
        .groupBy(*BATCH_KEY)
        .agg(
            F.expr("count(*) AS n_attempts"),
            F.expr("max(called_at) AS last_called_at"),
            F.expr("max_by(error_text, struct(called_at, call_id)) AS last_error"),
        )
        .join(successful_batches, list(BATCH_KEY), "left_anti")
    )
