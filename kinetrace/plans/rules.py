"""Decision tree rules for identifying participants."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kinetrace.models.forest import ForestModel, fit_decision_tree
from kinetrace.models.lineup import fit_classifier
from kinetrace.models.tree_nodes import ROOT, node_statistics, tree_nodes
from kinetrace.operators.splits import HELD_OUT, TRAIN, TrainingSet, write_feature_names
from kinetrace.plans.training_sets import prepare_training_set
from kinetrace.session import run_concurrently
from kinetrace.sources.storage import new_output, write_table
from kinetrace.study import TRAFFIC


def decision_tree_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the nodes of a fully grown tree fitted on traffic data, showing which features identify participants."""
    return publish_tree(prepare_training_set(spark, data_dir, TRAFFIC), output)


def publish_tree(dataset: TrainingSet, output: str | None = None) -> DataFrame:
    """Fit an exact decision tree with no depth limit on the train split and return its ``tree_nodes``.

    A node is split, even at zero gain, unless it is pure or all its features are constant. Writes
    ``model`` with its ``feature_names``, ``nodes``, and the ``predictions`` for the test and fast rows.
    """
    spark = dataset.rows.sparkSession
    train_df = dataset.split(TRAIN)
    model = fit_classifier(partial(fit_decision_tree, depth=None), train_df)
    if isinstance(model, ForestModel):
        nodes = tree_nodes(model, dataset.feature_names)
    else:
        root = node_statistics(
            train_df.withColumns({"node_path": lit(ROOT), "weight": lit(1)})
        )
        nodes = root.selectExpr(
            "node_path",
            "string(NULL) AS feature",
            "double(NULL) AS threshold",
            *root.columns[1:],
        )
    with new_output(spark, "decision-tree", output) as output_dir:
        stored_nodes, *_ = run_concurrently(
            spark,
            lambda: write_table(nodes, f"{output_dir}/nodes"),
            lambda: model.save(spark, f"{output_dir}/model"),
            lambda: write_feature_names(
                spark, dataset.feature_names, f"{output_dir}/model"
            ),
            lambda: write_table(
                model.score(dataset.split(*HELD_OUT)), f"{output_dir}/predictions"
            ),
        )
        return stored_nodes
