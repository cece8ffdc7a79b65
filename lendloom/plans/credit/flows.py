"""Month-over-month loan transitions between arrears states: flow rates and Markov chain projections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    lead,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from lendloom.functions.dates import is_month_end, calendar_month_diff
from lendloom.functions.labels import band, first_match
from lendloom.functions.measures import sum_money, safe_divide, total

# Maximum days past due for each open-loan state.
OPEN_STATES = {
    "CURRENT": 0,
    "1-30": 30,
    "31-60": 60,
    "61-90": 90,
    "91-120": 120,
    "121-150": 150,
    "151-180": 180,
}
WORST, PAID, WRITTEN_OFF = "181+", "PAID", "WO"
STATES = [*OPEN_STATES, WORST, PAID, WRITTEN_OFF]


def _count_transitions(loans: DataFrame) -> DataFrame:
    """Count loans and sum balances by month-end, state and next state.

    ``to_state`` is null for closed loans and for loans missing from the next month-end snapshot.
    """
    closed_state = first_match({WRITTEN_OFF: col("close_reason") == "WO"}, PAID)
    open_state = band("days_past_due", OPEN_STATES, WORST, missing="CURRENT")
    # Each window partition has one row per month-end.
    loan_window = Window.partitionBy("deal_reference").orderBy("business_date")
    has_next_month = (
        calendar_month_diff("business_date", lead("business_date").over(loan_window))
        == 1
    )
    has_transition = has_next_month & ~col("from_state").isin(PAID, WRITTEN_OFF)
    return (
        loans.filter(is_month_end("business_date"))
        .withColumn(
            "from_state",
            when(col("status") == "CLOSED", closed_state).otherwise(open_state),
        )
        .withColumn(
            "to_state", when(has_transition, lead("from_state").over(loan_window))
        )
        .groupBy("business_date", "from_state", "to_state")
        .agg(
            count("*").alias("loans"),
            sum_money(-col("outstanding_balance")).alias("balance"),
        )
    )


def compute_flow_rates(loans: DataFrame) -> DataFrame:
    """Count open loans per month-end and transition, with their share of all transitions from the same state."""
    from_state_total = F.sum("loans").over(
        Window.partitionBy("business_date", "from_state")
    )
    transitions = _count_transitions(loans).filter(col("to_state").isNotNull())
    return transitions.withColumn("flow_rate", safe_divide("loans", from_state_total))


def project_loan_states(loans: DataFrame, months: int) -> DataFrame:
    """Project expected loan counts per state and month by iteratively applying the pooled flow rates.

    The loan book is aggregated to its latest state counts and a transition matrix: about a hundred
    values, regardless of input size. The monthly iteration then runs in a single expression.
    """
    is_latest = col("business_date") == F.max("business_date").over(
        Window.partitionBy()
    )
    from_state = col("from_state")
    to_state = col("to_state")
    from_state_total = F.sum("moves").over(Window.partitionBy(from_state))
    transition_matrix = (
        _count_transitions(loans)
        .withColumn("is_latest", is_latest)
        .groupBy(from_state, coalesce(to_state, from_state).alias("target"))
        .agg(
            total("loans", to_state.isNotNull()).alias("moves"),
            total("loans", col("is_latest")).alias("stock"),
        )
        # A state with no observed transitions is absorbing: its only cell is a self-transition with rate 1.
        .withColumn("rate", coalesce(safe_divide("moves", from_state_total), lit(1.0)))
        .agg(
            sort_array(
                collect_list(struct(from_state, "target", "rate", "stock"))
            ).alias("cells")
        )
    )
    states = lit(STATES)

    def sum_by_state(state_field: str, value_fn) -> Column:
        """Map each state to the sum of ``value_fn`` over the cells whose ``state_field`` equals that state."""

        def sum_for_state(state: Column) -> Column:
            matching_cells = F.filter("cells", lambda cell: cell[state_field] == state)
            return aggregate(
                matching_cells, lit(0.0), lambda acc, cell: acc + value_fn(cell)
            )

        return map_from_arrays(states, transform(states, sum_for_state))

    def append_next_month(acc: Column, _: Column) -> Column:
        previous = element_at(acc, -1)
        return array_append(
            acc,
            sum_by_state(
                "target", lambda cell: previous[cell["from_state"]] * cell["rate"]
            ),
        )

    initial_counts = array(sum_by_state("from_state", lambda cell: cell["stock"]))
    projection = aggregate(
        array_repeat(lit(0), months), initial_counts, append_next_month
    )
    by_month = transition_matrix.select(
        posexplode(projection).alias("months_ahead", "expected")
    )
    return by_month.select(
        "months_ahead", explode("expected").alias("state", "expected_loans")
    )
