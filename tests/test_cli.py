"""The command-line runner lists every job and rejects unknown ones."""

from __future__ import annotations

import pytest

from outcome_mart.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in ("daily_star_refresh", "star_cumulative_outcomes", "feed_stream_ingest"):
        assert name in out
    assert "_cells" not in job_names()


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
