"""The offers of hubs, sorted into a tree of blocks whose best possible score is known for any follower.

Hubs that have many followers in common share one tree, and any other hub has its own. A tree holds each movie that one
of its hubs offers, and enough of the smallest other ids to fill a list on the fallback score. Movies are sorted so that
those with like amounts from all the hubs are adjacent. A block knows each hub's least and greatest amount below it, its
*box*, and holds its smallest movie ids, which are the ones that win a tie.

A follower needs those other ids in one tree only, and finds them in that of their largest hub. The tree of a small
hub thus stays small, even if its followers also draw on a hub that offers the whole catalogue.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, transform

from reelkin.functions.curves import hilbert_index
from reelkin.functions.stars import ranking_score
from reelkin.operators.frames import union_all
from reelkin.operators.joins import lookup, salted_join
from reelkin.operators.ranking import rank_within_groups, top_k
from reelkin.session import run_concurrently
from reelkin.settings import ITEM_BASED, MAX_STARS, USER_BASED
from reelkin.sources.scratch import materialize

FAN_OUT = 16
HUBS_PER_TREE = 8
# A hub joins only its most followed combinations, so all trees together stay linear in the offers.
SHARED_TREES_PER_HUB = 16

# A block holds this many more ids than a list, as a follower may have rated a few of them.
_SPARE_IDS = 6
_IDS_PER_PAGE = 1024
_CURVE_BITS = 7
# Relative to the terms, this exceeds what the order of a summation can change.
_BOUND_TOLERANCE = 2e-14


class ScoreTerm(NamedTuple):
    """In SQL, a score is `base` plus the mean of the sources' `value`, by `weight`.

    Dividing a movie's `amounts` by their `unit` changes no score, makes the boxes tighter, and leaves about `scale`.
    """

    base: str
    value: str
    weight: str
    unit: str
    scale: float
    source_columns: str


SCORE_TERMS = {
    ITEM_BASED: ScoreTerm(
        base="0D",
        value="signum({amount}) * source.rating",
        weight="abs({amount})",
        unit="greatest(array_max(amounts), -array_min(amounts))",
        scale=1,
        source_columns="rating",
    ),
    USER_BASED: ScoreTerm(
        base="coalesce(mean_rating, 0)",
        value="signum(source.similarity) * ({amount} - source.center)",
        weight="abs(double(source.similarity))",
        unit="1",
        scale=MAX_STARS,
        source_columns="similarity, center",
    ),
}


class OfferTrees:
    """The trees for `following`, which has a row per follower and hub, over the hubs' stored `offers`.

    `roots` has a row per follower and tree, with the follower's `sources` in it. `children` leads one level down.
    """

    def __init__(
        self,
        method: str,
        following: DataFrame,
        offers: DataFrame,
        known: DataFrame,
        top_n: int,
    ):
        self._term = SCORE_TERMS[method]
        self._n_ids = top_n + _SPARE_IDS
        self.roots, numbered = run_concurrently(
            known.sparkSession,
            lambda: materialize(self._roots(following)),
            lambda: materialize(rank_within_groups(known, [], ["movie_id"])),
        )
        trees = self.roots.groupBy("tree").agg(
            expr("first(sources.neighbor_id) AS hubs"), expr("max(reach) reach")
        )
        trees = materialize(trees)
        self._width = trees.selectExpr("max(size(hubs))").first()[0]
        stock = materialize(self._stock(trees, offers, numbered))
        stock = rank_within_groups(stock, ["tree"], ["signs", "curve", "movie_id"])
        self._levels = [self._merged(self._single_movies(stock))]
        last_block = self._levels[0].selectExpr("max(block)").first()[0] or 0
        while last_block := last_block // FAN_OUT:
            self._levels.insert(0, self._merged(self._levels[0]))

    @property
    def height(self) -> int:
        return len(self._levels)

    def children(self, opened: DataFrame, depth: int) -> DataFrame:
        """The blocks at `depth`, from 0, below the `opened` ones, with their `movies` and the `first_id` of those.

        For the follower, `bound` limits all scores in a block, and `promise` is the score of its first movie.
        """
        parents = opened.drop(
            "movies", "first_id", "bound", "promise"
        ).withColumnRenamed("block", "parent")
        blocks = lookup(parents, self._levels[depth], ["tree", "parent"]).withColumn(
            "bound", self._bound()
        )
        described = blocks.withColumns(
            {"first_id": expr("movies[0].movie_id"), "promise": self._promise()}
        )
        return described.drop("parent", "boxes", "has_unoffered", "first_amounts")

    def _promise(self) -> Column:
        def total(formula: str) -> str:
            terms = f"zip_with(sources, first_amounts, (source, x) -> nvl2(x, {formula.format(amount='x')}, 0))"
            return f"aggregate({terms}, 0D, (total, term) -> total + term)"

        base, value, weight, *_ = self._term
        estimate = (
            f"{base} + try_divide({total(f'{weight} * {value}')}, {total(weight)})"
        )
        return transform(expr(f"array(coalesce({estimate}, fallback))"), ranking_score)[
            0
        ]

    def _bound(self) -> Column:
        """A weighted mean is greatest when the values from some pivot up weigh most, and the others least."""
        base, value, weight, *_ = self._term

        def greatest(formula: str) -> str:
            return f"greatest({formula.format(amount='box.low')}, {formula.format(amount='box.high')})"

        lightest = f"IF(box.is_everywhere, {weight.format(amount='greatest(box.low, least(box.high, 0))')}, 0)"
        term = f"struct({greatest(value)} AS value, {greatest(weight)} AS heaviest, {lightest} AS lightest, box.low)"
        terms = f"filter(zip_with(sources, boxes, (source, box) -> {term}), term -> term.low IS NOT NULL)"
        chosen = "IF(term.value >= pivot.value, term.heaviest, term.lightest)"
        padded = f"(term.value + {_BOUND_TOLERANCE} * (abs(term.value) + abs({base})))"
        mean = f"""try_divide(aggregate(terms, 0D, (total, term) -> total + {chosen} * {padded}),
                              aggregate(terms, 0D, (total, term) -> total + {chosen}))"""
        offered = f"{base} + transform(array({terms}), terms -> array_max(transform(terms, pivot -> {mean})))[0]"
        highest = expr(f"array(greatest({offered}, IF(has_unoffered, fallback, NULL)))")
        # Passed to a function and out of a generator, the value is computed once however often it is named.
        return explode(transform(highest, ranking_score))

    def _roots(self, following: DataFrame) -> DataFrame:
        party = f"(row_number() OVER (PARTITION BY user_id ORDER BY neighbor_id) - 1) DIV {HUBS_PER_TREE} AS party"
        sources = f"sort_array(collect_list(struct(neighbor_id, {self._term.source_columns}))) AS sources"
        name = expr("array_join(sources.neighbor_id::array<string>, ',')")
        follower = ["user_id", "mean_rating", "fallback", "reach", "largest_hub"]
        parties = (
            following.selectExpr("*", party)
            .groupBy(*follower, "party")
            .agg(expr(sources))
        )
        parties = materialize(parties.withColumn("tree", name))

        wishes = (
            parties.filter("size(sources) > 1")
            .groupBy("tree", expr("sources.neighbor_id AS hubs"))
            .count()
        )
        votes = wishes.filter("count > 1").withColumn("hub", explode("hubs"))
        agreed = (
            top_k(votes, ["hub"], "count DESC, tree", SHARED_TREES_PER_HUB)
            .groupBy("tree")
            .count()
        )
        split = "IF(count = size(sources), array(sources), transform(sources, source -> array(source)))"
        seated = lookup(parties, agreed, "tree", "left").selectExpr(
            *follower, f"explode({split}) AS sources"
        )
        reach = expr("IF(array_contains(sources.neighbor_id, largest_hub), reach, 0)")
        return seated.withColumns(
            {"tree": name, "block": expr("0L"), "reach": reach}
        ).drop("largest_hub")

    def _stock(
        self, trees: DataFrame, offers: DataFrame, numbered: DataFrame
    ) -> DataFrame:
        """Each tree's movies with the hubs' `amounts`, their `signs`, and their place on a space-filling `curve`."""
        seats = trees.selectExpr("tree", "posexplode(hubs) AS (seat, neighbor_id)")
        filled = trees.filter("reach > 0")
        pages = filled.selectExpr(
            "tree", f"explode(sequence(0, reach DIV {_IDS_PER_PAGE})) AS page"
        )
        smallest = salted_join(
            pages,
            numbered.selectExpr(f"rank DIV {_IDS_PER_PAGE} AS page", "movie_id"),
            "page",
        )
        amounts = ", ".join(
            f"max(IF(seat = {seat}, double(amount), NULL))"
            for seat in range(self._width)
        )
        step = f"bigint(least(abs(nvl(x, 0)) / {self._term.scale}, 1) * {2**_CURVE_BITS - 1})"
        return (
            union_all([lookup(offers, seats, "neighbor_id"), smallest.drop("page")])
            .groupBy("tree", "movie_id")
            .agg(expr(f"array({amounts}) AS amounts"))
            .withColumn(
                "amounts", expr(f"transform(amounts, x -> x / {self._term.unit})")
            )
            .withColumn(
                "signs",
                expr(
                    "aggregate(amounts, 0, (signs, x) -> 3 * signs + nvl(1 + int(x > 0), 0))"
                ),
            )
            .withColumn(
                "curve",
                hilbert_index(expr(f"transform(amounts, x -> {step})"), _CURVE_BITS),
            )
        )

    def _single_movies(self, stock: DataFrame) -> DataFrame:
        return stock.selectExpr(
            "tree",
            f"(rank - 1) DIV {self._n_ids} AS parent",
            "transform(amounts, x -> struct(x AS low, x AS high, x IS NOT NULL AS is_everywhere)) AS boxes",
            "signs = 0 AS has_unoffered",
            "amounts AS first_amounts",
            "array(struct(movie_id, signs > 0 AS is_offered)) AS movies",
        )

    def _merged(self, blocks: DataFrame) -> DataFrame:
        """The stored parents of the blocks."""
        box = "struct(min({0}.low) AS low, max({0}.high) AS high, every({0}.is_everywhere) AS is_everywhere)"
        boxes = ", ".join(box.format(f"boxes[{seat}]") for seat in range(self._width))
        merged = blocks.groupBy("tree", expr("parent AS block")).agg(
            expr(f"array({boxes}) AS boxes"),
            expr("any(has_unoffered) AS has_unoffered"),
            expr("min_by(first_amounts, movies[0].movie_id) AS first_amounts"),
            expr(
                f"slice(sort_array(flatten(collect_list(movies))), 1, {self._n_ids}) AS movies"
            ),
        )
        return materialize(merged.withColumn("parent", expr(f"block DIV {FAN_OUT}")))
