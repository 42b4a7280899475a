"""Score a stream of forecast requests with fitted baselines, processing each request exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cashtide.operators.baselines import FittedBaselines
from cashtide.sources.store import Store
from cashtide.streaming.runner import deduplicate_stream, start
from cashtide.streaming.tables import AppendOnlyTable

LIVE_REQUESTS = "live/requests"
LIVE_PREDICTIONS = "live/answers"


def start_prediction_stream(
    requests_df: DataFrame,
    store: Store,
    baselines: FittedBaselines,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate requests over the stream's full history and append each ``model``'s ``prediction`` for the new ones.

    Pass :meth:`FittedBaselines.stored` models to avoid refitting them on every batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful queries run without adaptive query execution; joining from the stored batch restores its skew handling.
        stored_df = AppendOnlyTable(store, LIVE_REQUESTS).append(batch_id, batch_df)
        AppendOnlyTable(store, LIVE_PREDICTIONS).append(
            batch_id, baselines.forecast_by_model(stored_df)
        )

    new_requests_df = deduplicate_stream(
        requests_df.select("request_id", "atm_id", "target_date"), "request_id"
    )
    return start(new_requests_df, store, "requests", process_batch, trigger_interval)


def read_live_predictions(store: Store) -> DataFrame:
    """Read the predictions written by the stream so far."""
    return AppendOnlyTable(store, LIVE_PREDICTIONS).read()
