"""Recovery of polluted fact rows: purge into a new folder and report around the purge.

The purge scope is literal business-id prefixes (at least six characters, per
fact table) and exact log positions. Before and after the purge the quality
report is graded, and the after-state is put through the snapshot gate. A dry
run writes no table or report and tells what a purge would match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from starledger import session, spec
from starledger.operators import repair as R
from starledger.plans import quality as C
from starledger.plans.snapshot import grade
from starledger.sources.star import StarStore


def recover(spark: SparkSession, build, prefixes: Mapping[str, str], positions: Sequence[str],
            dry_run: bool, skip_gate: bool, as_of: Column, out_dir: str | None = None) -> DataFrame:
    """Runs a recovery over a build's serving tables and returns its one-row report."""
    prefixes = R.check_prefixes(prefixes)
    positions = sorted(set(positions))
    if not prefixes and not positions:
        raise ValueError("a recovery needs at least one id prefix or log position")
    before = {t: build.star(t, with_seq=True) for t in spec.FACTS}
    stars_before = build.stars()
    outcomes = build.outcomes()
    matched_before = R.count_matches(before, prefixes, positions).first()["matched"]

    out_dir = out_dir or session.work_path(spark, "recovery")
    if dry_run:
        after_facts = {t: df.drop("seq") for t, df in before.items()}
    else:
        store = StarStore(spark, f"{out_dir}/star")
        for t, df in R.purge_facts(before, prefixes, positions).items():
            store.write_batch(t, df, 0)
        after_facts = {t: store.read(t) for t in spec.FACTS}
    stars_after = dict(stars_before)
    stars_after.update(after_facts)
    matched_after = R.count_matches(after_facts, prefixes, positions).first()["matched"]

    before_state = grade(spark, stars_before, outcomes, as_of)
    after_state = before_state if dry_run else grade(spark, stars_after, outcomes, as_of)
    q_before, q_after = (s.report.first()["overall_status"] for s in (before_state, after_state))
    gate = None if skip_gate else C.snapshot_quality_gate(after_state.document(as_of), as_of).isEmpty()
    passed = matched_after == 0 and (skip_gate or bool(gate))
    labels = sorted(f"{spec.BUSINESS_IDS[t]}:{p}" for t, p in prefixes.items())
    row = (labels, list(positions), int(matched_before), 0 if dry_run else int(matched_before),
           int(matched_after), q_before, q_after, gate, passed)
    report = spark.createDataFrame([row], "prefixes array<string>, positions array<string>, matched_before bigint, "
                                          "deleted bigint, matched_after bigint, quality_before string, "
                                          "quality_after string, gate_passed boolean, passed boolean")
    if not dry_run:
        report.coalesce(1).write.mode("overwrite").json(f"{out_dir}/report")
    return report
