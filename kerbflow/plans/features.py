"""Jobs that build the forecast model's input features from the flow log."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators import features, history, sequences
from kerbflow.operators.graphs import compute_convolution_weights
from kerbflow.plans import inputs
from kerbflow.sources.outputs import save
from kerbflow.workspace import checkpoint, get_output_folder


def sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each sensor's history: window count, mean, standard deviation and latest flow."""
    return history.summarise_history(inputs.history(spark, data_dir))


def flow_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flow's z-score relative to its sensor's history."""
    return history.compute_zscores(inputs.history(spark, data_dir))


def sensor_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous node indices to the sensors with history, as graph libraries expect."""
    return features.build_node_index(inputs.history(spark, data_dir))


def indexed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map stored connections to node indices, keeping those whose endpoints both have history."""
    node_index = sensor_index(spark, data_dir)
    return features.index_links(inputs.connections(spark, data_dir), node_index)


def sensor_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training, validation and test splits by sensor rather than by time."""
    return features.with_split(
        inputs.history(spark, data_dir).select("sensor").distinct()
    )


def padded_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each sensor's standardised flows, padded to equal length; return one row per step."""
    table_path = f"{get_output_folder(spark, 'sequences', output_dir)}/sequences"
    flows = sequences.build_flow_sequences(
        inputs.history(spark, data_dir), sequences.UNLIMITED_PART_STEPS
    )
    return sequences.explode_padded_steps(
        save(sequences.pad_sequences(checkpoint(flows)), table_path)
    )


def training_examples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one example per sensor, holding out its latest flow as the target. Raises if empty."""
    table_path = f"{get_output_folder(spark, 'examples', output_dir)}/examples"
    examples = sequences.build_held_out_examples(
        inputs.history(spark, data_dir), part_steps=sequences.UNLIMITED_PART_STEPS
    )
    saved_examples = save(history.require_history(checkpoint(examples)), table_path)
    return saved_examples.selectExpr(
        "sensor",
        "input_count",
        "mean_flow",
        "std_flow",
        "element_at(inputs, -1) AS last_input",
        "target_time",
        "target_flow",
        "target",
    )


def graph_weights(
    spark: SparkSession, data_dir: str, directed: bool = False
) -> DataFrame:
    """Compute the normalised edge weights for the graph convolutions."""
    sensors = inputs.load_sensors_with_history(spark, data_dir)
    return compute_convolution_weights(
        sensors, inputs.connections(spark, data_dir), directed
    )
