"""Threshold grades and the profile change report against plain Python versions."""

from __future__ import annotations

import json
import math

import pytest

from shelfmap.plans import queries as Q
from shelfmap.plans.build import DailyPlan
from shelfmap.sources.tables import Inputs


def threshold_rows(term_query, level, packed):
    kept = []
    for entry in (packed or "").split(","):
        fields = entry.strip().split(":")
        if len(fields) != 3:
            continue
        try:
            score = float(fields[2])
        except ValueError:
            continue
        if math.isnan(score):
            continue
        kept.append((fields[0], fields[1], round(score, 4)))
    kept = kept[:5]
    if not kept:
        return []
    total = sum(s for _, _, s in kept)
    lo, hi = min(s for _, _, s in kept), max(s for _, _, s in kept)
    rows = []
    for rank, (cid, name, s) in enumerate(kept, start=1):
        share = s / total
        nm = 1.0 if hi == lo else (s - lo) / (hi - lo)
        grade, peak = ("A", "Y") if share >= 0.7 else (("B", "N") if share >= 0.4 else ("C", "N"))
        if nm >= 0.6:
            grade = "A"
        rows.append((term_query, level, rank, cid, name, s, share, nm, grade, peak))
    return rows


def test_threshold_grades_match_python(spark, mid_dir):
    profile = DailyPlan(Inputs(spark, mid_dir)).profile.collect()
    want = []
    for r in profile:
        for level, col in (("leaf", "leaf_cate_score"), ("cate2", "cate2_score"), ("cate1", "cate1_score")):
            want += threshold_rows(r.term_query, level, getattr(r, col))
    got = [tuple(r) for r in Q.threshold_grade_profiles(spark, mid_dir).collect()]
    key = lambda r: (r[0], r[1], r[2])
    got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:5] == w[:5] and g[8:] == w[8:]
        assert g[5:8] == pytest.approx(w[5:8])


def top_leaf(text):
    try:
        doc = json.loads(text)
    except (TypeError, ValueError):
        return None
    leaves = doc.get("leaf_cate") if isinstance(doc, dict) else None
    if not isinstance(leaves, list) or not leaves or not isinstance(leaves[0], dict):
        return None
    value = leaves[0].get("id")
    return None if value is None else str(value)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_profile_changes_match_python(spark, request, which):
    folder = request.getfixturevalue(which)
    plan = DailyPlan(Inputs(spark, folder))
    new = {r.rowkey: top_leaf(r.cate_info) for r in plan.documents.collect()}
    newest = {}
    for r in plan.inputs.served_profiles.where("cate_info IS NOT NULL").collect():
        if r.rowkey not in newest or r.write_ts > newest[r.rowkey][0]:
            newest[r.rowkey] = (r.write_ts, r.cate_info)
    old = {k: top_leaf(v[1]) for k, v in newest.items()}
    want = {}
    for key in set(new) | set(old):
        if key not in old:
            want[key] = ("new", None, new[key])
        elif key not in new:
            want[key] = ("dropped", old[key], None)
        else:
            want[key] = ("same" if old[key] == new[key] else "changed", old[key], new[key])
    got = {r.rowkey: (r.status, r.old_top_leaf, r.new_top_leaf) for r in Q.profile_change_report(spark, folder).collect()}
    assert got == want
