"""The command-line entry point runs a job end to end in its own process."""

import os
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq


def test_prepare_lake_from_the_command_line(tiny_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="tripscope-cli-"), "lake")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root)
    done = subprocess.run([sys.executable, "-m", "tripscope.cli", "prepare-lake",
                           "--data", tiny_dir, "--out", out],
                          capture_output=True, text=True, env=env, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "cleaned_trips" in done.stdout
    zones = pq.read_table(os.path.join(out, "cleaned_zones"))
    assert zones.num_rows == pq.read_table(os.path.join(tiny_dir, "taxi_zones.parquet")).num_rows


def test_zone_wealth_from_the_command_line(tiny_dir):
    import csv

    work = tempfile.mkdtemp(prefix="tripscope-cli-")
    shapes = os.path.join(work, "shapes.csv")
    # Made-up zone map: one rectangle around the whole city and one far away.
    with open(shapes, "w", newline="") as f:
        w = csv.writer(f)
        w.writerow(["LocationID", "the_geom"])
        w.writerow(["1", "MULTIPOLYGON (((-75 40, -73 40, -73 41.5, -75 41.5, -75 40)))"])
        w.writerow(["2", "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))"])
    out = os.path.join(work, "placed")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root)
    done = subprocess.run([sys.executable, "-m", "tripscope.cli", "zone-wealth", "--data", tiny_dir,
                           "--shapes", shapes, "--out", out],
                          capture_output=True, text=True, env=env, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "dominant_wealth" in done.stdout
    placed = pq.read_table(out).to_pydict()
    assert set(placed["zone_id"]) <= {1, None} and 1 in placed["zone_id"]
