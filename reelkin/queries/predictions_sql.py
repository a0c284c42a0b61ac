"""DuckDB SQL equivalents of the `predictions` queries."""

from reelkin.queries.inputs_sql import PREDICTIONS_CTE, HALF_STAR_CTE, build_query

_SERVING_SELECT = (
    "SELECT user_id, movie_id, prediction, n_support, used_fallback FROM predictions"
)

ITEM_PREDICTIONS = build_query(
    PREDICTIONS_CTE, select=f"{_SERVING_SELECT} WHERE model = 'item'"
)

USER_PREDICTIONS = build_query(
    PREDICTIONS_CTE, select=f"{_SERVING_SELECT} WHERE model = 'user'"
)

HALF_STAR_PREDICTIONS = build_query(HALF_STAR_CTE, select="SELECT * FROM starred")

SCORED_TEST_ROWS = build_query(
    PREDICTIONS_CTE,
    select="""
SELECT user_id, movie_id, rating, (FROM overall) AS baseline_prediction,
       i.prediction AS item_prediction, u.prediction AS user_prediction
FROM tested JOIN predictions i USING (user_id, movie_id) JOIN predictions u USING (user_id, movie_id)
WHERE i.model = 'item' AND u.model = 'user'""",
)
