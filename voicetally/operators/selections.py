"""Compute the dashboard's filter options and match selections to answers.

A selection is three lists (`genders`, `questions`, `campaigns`; empty means any) and a dollar
range. A cell is one combination of values of the four columns that a selection filters on.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    struct,
)

from voicetally.operators.aggregate import GROUP
from voicetally.operators.joins import join_lookup, sum_by
from voicetally.operators.ranking import with_rank
from voicetally.operators.requests import distinct_selections, selection_key
from voicetally.scratch import materialize

# The dashboard shows transfers below this many dollars.
AMOUNT_CAP = 1000
# Maps each filter column to the array column holding a selection's choices, most selective first.
FILTERS = {"question": "questions", "campaign": "campaigns", "gender": "genders"}
CELL_COLUMNS = [*FILTERS, "usdollar"]


def filter_below_cap(df: DataFrame, keep_enrollment: bool = False) -> DataFrame:
    """Keep rows below the dashboard's amount cap, plus null amounts if `keep_enrollment` is set."""
    is_below_cap = col("usdollar") < AMOUNT_CAP
    return df.filter(
        is_below_cap | isnull("usdollar") if keep_enrollment else is_below_cap
    )


def filter_options(dataset: DataFrame) -> DataFrame:
    """Return each filter's choices with their answer counts."""
    combinations = dataset.groupBy(*FILTERS).count()
    choices = combinations.unpivot("count", [*FILTERS], "filter_name", "choice")
    return choices.groupBy("filter_name", "choice").agg(F.sum("count").alias("answers"))


def amount_steps(dataset: DataFrame) -> DataFrame:
    """Number the distinct amounts in ascending order as slider steps, and add the maximum."""
    amounts = dataset.select("usdollar").filter("usdollar IS NOT NULL").distinct()
    steps = with_rank(amounts, ["usdollar"], "step_no")
    return steps.withColumn("top_amount", steps.agg(F.max("usdollar")).scalar())


def count_cells(dataset: DataFrame) -> DataFrame:
    """Count the `answers` and aggregate `groups` in each cell."""
    return dataset.groupBy(*CELL_COLUMNS).agg(
        count("*").alias("answers"), count_distinct("payment").alias("groups")
    )


def numbered_choices(cells: DataFrame, *count_cols: str) -> DataFrame:
    """Sum `count_cols` per `control` and `choice`, and number the choices in ascending order."""
    filter_args = (f"'{name}', {name}, NULL" for name in FILTERS)
    stack_args = ", ".join([*filter_args, "'usdollar', string(usdollar), usdollar"])
    stack_expr = (
        f"stack({len(CELL_COLUMNS)}, {stack_args}) AS (control, choice, amount)"
    )
    unpivoted = cells.selectExpr(stack_expr, *count_cols)
    totals = materialize(
        sum_by(unpivoted.dropna(subset="choice"), "control", "choice", "amount")
    )
    ranked = with_rank(totals, ["amount", "choice"], "choice_no", ["control"])
    return ranked.select("control", "choice", "choice_no", *count_cols)


def facet_counts(dataset: DataFrame) -> DataFrame:
    """Aggregate answers, recipients and amounts over a cube of the filters; null means any."""
    facets = ["gender", "campaign", "question"]
    amount_aggs = [
        F.min("min_amount").alias("min_amount"),
        F.max("max_amount").alias("max_amount"),
    ]
    per_recipient = dataset.groupBy(*facets, "recipient_id").agg(
        count("*").alias("answers"),
        F.min("usdollar").alias("min_amount"),
        F.max("usdollar").alias("max_amount"),
    )
    return per_recipient.cube(*facets).agg(
        F.sum("answers").alias("answers"),
        count_distinct("recipient_id").alias("recipients"),
        *amount_aggs,
    )


def match_cells(cells: DataFrame, selections: DataFrame, slack: int = 0) -> DataFrame:
    """Pair each cell with the `request_id` of every selection that matches it.

    Each selection gets one join key per choice in its most selective list, and each cell gets
    keys for its three filter values and "any". This allows an equi-join, so a cell is only
    compared with selections that are likely to match.

    A range from at most 1 up to the maximum amount is the slider's default and matches any amount.
    `slack` extends the lower bound by that much; `in_range` is false for the extra matches.
    """
    join_key_cases = " ".join(
        f"WHEN size({choices}) > 0 THEN transform(array_distinct({choices}), c -> '{name}:' || c)"
        for name, choices in FILTERS.items()
    )
    slider_max = coalesce(cells.agg(F.max("usdollar")).scalar(), "max_amount")
    is_full_range = (col("min_amount") <= 1) & (col("max_amount") >= slider_max)
    keyed_selections = selections.select(
        "request_id",
        *FILTERS.values(),
        "min_amount",
        "max_amount",
        is_full_range.alias("at_rest"),
        expr(f"explode(CASE {join_key_cases} ELSE array('any') END) AS heading"),
    )
    cell_join_keys = ", ".join(f"'{name}:' || {name}" for name in FILTERS)
    keyed_cells = cells.selectExpr(
        "*", f"explode(array({cell_join_keys}, 'any')) AS heading"
    )
    filter_condition = " AND ".join(
        f"(size({choices}) = 0 OR array_contains({choices}, {name}))"
        for name, choices in FILTERS.items()
    )
    return (
        join_lookup(keyed_cells, keyed_selections, ["heading"])
        .filter(filter_condition)
        .filter(
            f"at_rest OR (usdollar + {slack} >= min_amount AND usdollar <= max_amount)"
        )
        .selectExpr(
            *cells.columns,
            "request_id",
            "at_rest OR usdollar >= min_amount AS in_range",
        )
    )


def selected_groups(dataset: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each group's counts of answers and distinct `selections`, and its first request id.

    To trace a result back to its groups, pass only its request.
    """
    groups = materialize(dataset.groupBy(*GROUP).agg(count("*").alias("answers")))
    matches = match_cells(
        groups.select(*CELL_COLUMNS).distinct(), distinct_selections(requests)
    )
    cell_key = struct(*CELL_COLUMNS).alias("cell")
    selection_counts = matches.groupBy(cell_key).agg(
        count("*").alias("selections"), F.min("request_id").alias("first_request_id")
    )
    joined = join_lookup(
        groups.select("*", cell_key), selection_counts, ["cell"], "left"
    )
    return joined.drop("cell").fillna(0, ["selections"])


def selection_sizes(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the answers and groups that each request selects, and flag empty results.

    `cells` is the stored result of `count_cells`. `legacy_answers` is the count under the legacy
    rule, whose range began one dollar lower.
    """
    selections = distinct_selections(requests)
    counts = (
        match_cells(cells, selections, slack=1)
        .groupBy("request_id")
        .agg(
            expr("sum(if(in_range, answers, 0)) AS answers"),
            expr("sum(if(in_range, groups, 0)) AS group_count"),
            expr("sum(answers) AS legacy_answers"),
        )
    )
    selection_counts = counts.join(
        selections.select("request_id", "selection"), "request_id"
    )
    keyed_requests = requests.select("request_id", selection_key().alias("selection"))
    request_counts = join_lookup(
        keyed_requests, selection_counts.drop("request_id"), ["selection"], "left"
    ).fillna(0)
    return request_counts.selectExpr(
        "request_id",
        "answers",
        "group_count",
        "answers = 0 AS too_narrow",
        "legacy_answers",
    )
