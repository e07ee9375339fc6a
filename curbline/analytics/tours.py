"""Chain rides into tours that one taxi could drive by waiting in each drop-off zone.

Each (date, zone) pair is modeled as a FIFO queue: a ride is enqueued in its drop-off zone and
expires after an hour, and each pickup is matched to the longest-waiting ride. Tours never span
pickup dates, so rides are partitioned by date, sorted and processed in a single pass. Shuffle
volume therefore depends only on the number of rides, not on tour length.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from curbline.functions import clock
from curbline.functions.numeric import floor_quotient
from curbline.functions.trips import is_plausible_duration, start_and_end
from curbline.operators.validation import filter_trips_with_zone_ids
from curbline.schema import DROPOFF_ZONE, ROUTE

_MAX_WAIT_MICROS = clock.MICROS_PER_HOUR
_TOURS_PER_BATCH = 10_000

_RIDE_KEY = ["start", "end", *ROUTE]
_QUEUE_ORDER = ["end", "start", *ROUTE]


def chain_tours(trips: DataFrame) -> DataFrame:
    """Return one row per tour with its first ride, last drop-off, and busy and idle time.

    Rides are deduplicated on both timestamps and both zones, and must last between one minute and
    three hours. Each ride is chained to the earliest-ending ride that has the same pickup date,
    ended in its pickup zone at most an hour earlier, and has no successor yet.
    """
    start, end = F.col("start"), F.col("end")
    rides = filter_trips_with_zone_ids(trips).select(*start_and_end(), *ROUTE)
    rides = rides.where(
        is_plausible_duration((end - start) / clock.MICROS_PER_SECOND)
    ).distinct()
    with_day = rides.select(
        floor_quotient(start, clock.MICROS_PER_DAY).alias("day"), *_RIDE_KEY
    )
    tours = _simulate_zone_queues(
        with_day.repartition("day").sortWithinPartitions(*_RIDE_KEY)
    )

    idle_micros = F.col("last_end") - start - F.col("busy")
    return tours.select(
        clock.from_epoch_micros(start).alias("first_pickup"),
        clock.from_epoch_micros(end).alias("first_dropoff"),
        *ROUTE,
        clock.from_epoch_micros(F.col("last_end")).alias("last_dropoff"),
        F.col(f"last_{DROPOFF_ZONE}").alias("end_locationid"),
        "rides",
        (F.col("busy") / clock.MICROS_PER_SECOND).alias("busy_seconds"),
        (idle_micros / clock.MICROS_PER_SECOND).alias("idle_seconds"),
    )


def _simulate_zone_queues(sorted_rides: DataFrame) -> DataFrame:
    """Return each tour's last ride, first ride, number of ``rides`` and ``busy`` time.

    Expired tours are evicted every hour of event time, so a task only holds tours with a pickup in
    the last five hours. The helpers are nested so that they are serialized with the task and
    executors do not need this library installed.
    """
    output_schema = sorted_rides.select(
        *(F.col(name).alias(f"last_{name}") for name in _QUEUE_ORDER),
        *_RIDE_KEY,
        *(F.lit(0).cast("long").alias(name) for name in ("rides", "busy")),
    ).schema
    tour_type = pa.struct(to_arrow_schema(output_schema))

    def evict_expired(queue: list[tuple], now: int) -> Iterator[tuple]:
        while queue and queue[0][0] < now - _MAX_WAIT_MICROS:
            yield heappop(queue)

    def iter_completed_tours(rides: Iterable[tuple]) -> Iterator[tuple]:
        queues, last_eviction = defaultdict(list), None
        for day, start, end, origin, destination in rides:
            if last_eviction is None or start - last_eviction >= _MAX_WAIT_MICROS:
                last_eviction = start
                for key, queue in list(queues.items()):
                    yield from evict_expired(queue, start)
                    if not queue:
                        del queues[key]
            queue = queues[day, origin]
            yield from evict_expired(queue, start)
            if queue and queue[0][0] <= start:
                *first_ride, count, busy = heappop(queue)[len(_QUEUE_ORDER) :]
            else:
                first_ride = (start, end, origin, destination)
                count = 0
                busy = 0
            tour = (
                end,
                start,
                origin,
                destination,
                *first_ride,
                count + 1,
                busy + end - start,
            )
            heappush(queues[day, destination], tour)
        yield from chain.from_iterable(queues.values())

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            zip(*(c.to_numpy(False).tolist() for c in batch.columns))
            for batch in batches
        )
        tours = iter_completed_tours(chain.from_iterable(rows))
        while tour_batch := list(islice(tours, _TOURS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(tour_batch, tour_type))

    return sorted_rides.mapInArrow(process_partition, output_schema)
