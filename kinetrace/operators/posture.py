"""Posture fingerprints: a short feature vector per minute of movement that is stable for each wearer.

* Controller positions are relative to the headset, so they are independent of where the wearer stands.
* No time derivatives are used, so the result is independent of speed of play and sample rate.
* Angles are encoded as sines, which avoids the discontinuity where degrees wrap around.
* Each measure is a median, so it is robust to a minority of corrupted samples.
* Each fingerprint depends only on its own minute, so a partial recording is enough.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, floor

from kinetrace.functions import sql_text
from kinetrace.functions.buckets import UNBOUNDED_BUCKETS
from kinetrace.operators.signals import order_by_time, deduplicate_samples
from kinetrace.study import AXES, DEVICES

POSTURE_MEASURES = {
    **{
        f"{hand}_offset_{axis}": f"{hand}_pos_{axis} - head_pos_{axis}"
        for hand in ("left", "right")
        for axis in AXES
    },
    **{
        f"{device}_tilt_{axis}": f"sin(radians({device}_orient_{axis}))"
        for device in DEVICES
        for axis in AXES
    },
}

_SKETCH_ACCURACY = 1000


def posture_fingerprints(samples: DataFrame) -> DataFrame:
    """Compute a ``fingerprint`` of median posture measures for each recording and ``minute_no``.

    Minutes use the recording's own clock, regardless of its first timestamp; minute 1 begins at 0 s.
    An element is null if its device was not tracked at all during that minute.
    """
    deduplicated_df = deduplicate_samples(
        order_by_time(samples, buckets=UNBOUNDED_BUCKETS)
    ).rows
    medians = sql_text.sql_array(
        f"percentile_approx({sql_text.finite_or_null(measure)}, 0.5, {_SKETCH_ACCURACY})"
        for measure in POSTURE_MEASURES.values()
    )
    return deduplicated_df.groupBy(
        "recording_id", floor(col("time_s") / 60 + 1).alias("minute_no")
    ).agg(count("*").alias("samples"), expr(medians).alias("fingerprint"))
