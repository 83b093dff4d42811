"""Test how many bytes ALS blocks store and shuffle per rating."""

from reelrank.models.als import AlsParams, AlsTrainer
from tests.traffic import measure_transferred_bytes

NUM_PAIRS = 20_000


def test_als_blocks_have_low_byte_overhead_per_rating(spark):
    ratings = spark.range(NUM_PAIRS).selectExpr(
        "id div 50 AS user_id", "id % 50 AS movie_id", "id % 3 + 1D AS rating"
    )
    trainer = AlsTrainer(ratings, blocks=2)

    transferred_bytes = measure_transferred_bytes(
        spark, lambda: trainer.fit(AlsParams(2, 1)), "repartitionById"
    )
    assert 0 < transferred_bytes < 22 * NUM_PAIRS
