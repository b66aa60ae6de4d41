"""Job that detects vote stuffing and writes the results for moderator review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from reelmark.analytics.vote_stuffing import (
    Evidence,
    find_collusion_rings,
    rank_without_suspects,
    score_accounts,
)
from reelmark.operators.skew import bounded_tasks
from reelmark.session import run_concurrently
from reelmark.storage.files import publishing, write_summary
from reelmark.storage.scratch import write_with_metrics, write_table


def detect_vote_stuffing(
    all_ratings: DataFrame,
    raters: DataFrame,
    output: str,
    false_alarm_rate: float = 0.001,
) -> DataFrame:
    """Detect accounts that inflate or deflate movie ratings, and rank all movies without their votes.

    Writes ``accounts`` (scores for every account), ``rings`` (colluding accounts), ``campaigns``
    and ``ranking``. Returns the ranking.
    """
    spark = all_ratings.sparkSession
    # Concurrent steps share the session config, so it must not be restored until all of them have finished.
    with publishing(spark, output) as staging_dir, bounded_tasks(
        spark, all_ratings.count()
    ):
        evidence = Evidence.of(all_ratings)
        accounts, metrics = write_with_metrics(
            score_accounts(evidence, raters, false_alarm_rate),
            f"{staging_dir}/accounts",
            n_suspects=count_if("is_suspect"),
        )
        ranking, *_ = run_concurrently(
            spark,
            lambda: write_table(
                rank_without_suspects(evidence, accounts), f"{staging_dir}/ranking"
            ),
            lambda: find_collusion_rings(evidence).write.parquet(
                f"{staging_dir}/rings"
            ),
            lambda: evidence.campaigns.write.parquet(f"{staging_dir}/campaigns"),
        )
        write_summary(
            spark,
            staging_dir,
            n_accounts=metrics["n_rows"],
            n_suspects=metrics["n_suspects"],
        )
    return spark.read.schema(ranking.schema).parquet(f"{output}/ranking")
