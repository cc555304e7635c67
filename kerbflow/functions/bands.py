"""Traffic colour bands for the map."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow.functions.columns import ColumnOrName, as_column

# Net vehicles per minute at which a marker turns orange or red.
ORANGE_THRESHOLD = 5.0
RED_THRESHOLD = 15.0


def traffic_band(flow: ColumnOrName) -> Column:
    """Map signed flow to green, orange or red. Outflow is green, NaN is red and null stays null."""
    flow = as_column(flow)
    return (
        F.when(flow < ORANGE_THRESHOLD, "green")
        .when(flow < RED_THRESHOLD, "orange")
        .when(flow.isNotNull(), "red")
    )
