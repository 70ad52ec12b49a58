"""Each message of the log is delivered once, whatever happens between runs."""

import datetime as dt
import os

from mentionflow import schemas
from mentionflow.sources.follow import all_delivered, deliver_new

T0 = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def _log(spark, offsets, hour, topic="feed_posts_pryce_Northvale"):
    # Made-up messages, a minute apart.
    rows = [(topic, 0, o, None, f"{hour}/{o}".encode(), T0 + dt.timedelta(hours=hour, minutes=o)) for o in offsets]
    return spark.createDataFrame(rows, schemas.MESSAGES)


def test_runs_continue_where_they_stopped(spark, scratch):
    take = lambda log: sorted(bytes(r.value).decode() for r in deliver_new(log, f"{scratch}/inbox", f"{scratch}/positions").collect())
    first = _log(spark, [0, 2, 5], 0)
    assert take(first) == ["0/0", "0/2", "0/5"]
    assert take(first) == []
    # Offsets 0 to 4 have expired, 6 and 7 never were.
    assert take(_log(spark, [5, 8, 9], 0)) == ["0/8", "0/9"]
    # Created anew, and shorter than before; another topic appears.
    short = _log(spark, [0, 1], 5)
    assert take(short.union(_log(spark, [3], 2, "feed_raw"))) == ["2/3", "5/0", "5/1"]
    # Created anew once more, and by now longer than before.
    assert take(_log(spark, range(4), 9)) == ["9/0", "9/1", "9/2", "9/3"]
    assert all_delivered(spark, f"{scratch}/inbox", schemas.MESSAGES).count() == 12


def test_a_run_that_broke_off_is_repeated(spark, scratch):
    inbox, positions = f"{scratch}/inbox", f"{scratch}/positions"
    deliver_new(_log(spark, [0, 1], 0), inbox, positions)
    deliver_new(_log(spark, [0, 1, 2], 0), inbox, positions)
    # It died after the messages, before the positions.
    (noted,) = [n for n in os.listdir(positions) if n.startswith("segment=b1-")]
    os.rename(f"{positions}/{noted}", f"{scratch}/moved")
    assert deliver_new(_log(spark, [0, 1, 2, 3], 0), inbox, positions).count() == 1
    # It died while it wrote the messages.
    (part,) = [n for n in os.listdir(inbox) if n.startswith("segment=b2-")]
    (noted,) = [n for n in os.listdir(positions) if n.startswith("segment=b2-")]
    os.remove(f"{inbox}/{part}/_SUCCESS")
    os.rename(f"{positions}/{noted}", f"{scratch}/moved-too")
    assert deliver_new(_log(spark, [0, 1, 2, 3], 0), inbox, positions).count() == 1
    assert all_delivered(spark, inbox, schemas.MESSAGES).count() == 4
