"""Which of the city's open problems to solve first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityvoice import schemas
from cityvoice.functions.parsing import parse_wall_clock
from cityvoice.operators.bounded import dense_index
from cityvoice.operators.offices import HOUR, current_rows, microseconds_between
from cityvoice.operators.response import predict_response
from cityvoice.session import shared_root


def prioritise_issues(raw: DataFrame, groups: DataFrame, model: DataFrame) -> DataFrame:
    """Open issues of an export with their priority, 1 being the most urgent.

    ``groups`` gives each ticket_id its group_id; a group with an open ticket is
    an issue. It has waited since its oldest open ticket and is overdue when that
    is longer than the response-time ``model`` allows for this ticket. Overdue
    issues come first, then those with more open reports, then older ones.
    Tickets count by their current row; issues without a readable time come last
    among their like.
    """
    shared_root(raw.sparkSession)
    is_open = ~F.col("state").eqNullSafe(schemas.FINISHED_STATE)
    tickets = current_rows(raw).select("ticket_id", "district", "type", "seen", parse_wall_clock("timestamp").alias("opened"), is_open.alias("open"))
    tickets = tickets.join(groups.select("ticket_id", "group_id"), "ticket_id").checkpoint()
    now = F.lit(tickets.agg(F.max("seen").cast("string")).first()[0]).cast("timestamp_ntz")
    oldest = F.min(F.when(F.col("open") & F.col("opened").isNotNull(), F.struct("opened", "ticket_id", "district", "type")))
    issues = (
        tickets.groupBy("group_id")
        .agg(F.count(F.lit(1)).alias("reports"), F.count_if("open").alias("open_reports"), oldest.alias("oldest"))
        .where("open_reports > 0")
        .select("group_id", "reports", "open_reports", (microseconds_between(F.col("oldest.opened"), now) / HOUR).alias("waited_hours"), "oldest.district", "oldest.type")
    )
    late = F.when(F.col("waited_hours").isNotNull(), F.col("late_after_hours"))
    judged = predict_response(issues, model).withColumn("late_after_hours", late)
    judged = judged.withColumn("overdue", F.coalesce(F.col("waited_hours") > F.col("late_after_hours"), F.lit(False)))
    order = F.struct(~F.col("overdue"), -F.col("open_reports"), F.col("waited_hours").isNull(), -F.col("waited_hours"), "group_id")
    placed = dense_index(judged.withColumn("order", order), "order", "place")
    return placed.select((F.col("place") + 1).alias("priority"), "group_id", "reports", "open_reports", "waited_hours", "late_after_hours", "overdue")
