import re

from hazecast.models.serving import Forests
from hazecast.schema import TREE_NODE_SCHEMA
from tests.test_plans import get_formatted_plan


def test_predict_packs_features_into_one_column_and_routes_nulls_right(spark):
    split = {"feature": "b", "threshold": 1.5, "left_no": 1, "right_no": 2}
    stump = [split, {"leaf_value": 10.0}, {"leaf_value": 20.0}]
    nodes = [
        node | {"tree_no": 0, "node_no": node_no, "cover": 1}
        for node_no, node in enumerate(stump)
    ]
    forests = Forests(
        spark.createDataFrame(nodes, TREE_NODE_SCHEMA).selectExpr("*", "0 AS trial"),
        by="trial",
        features="ab",
    )
    rows = [(1, 0, None, 1), (2, 0, 0.5, 2), (3, 0, 0.5, None)]
    predictions = forests.predict(
        spark.createDataFrame(rows, "id long, trial int, a double, b int"), ["id"]
    )
    assert dict(predictions.collect()) == {1: 10, 2: 20, 3: 20}
    [arrow_input] = set(
        re.findall(r"\) MapInArrow\nInput .*", get_formatted_plan(predictions))
    )
    assert not re.search(r"\b[ab]#", arrow_input)
