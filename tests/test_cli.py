"""The command-line runner."""

from tidepool.__main__ import jobs, main


def test_lists_every_job(capsys):
    found = jobs()
    assert {"pagerank", "trending_words", "error_curve", "link_list_quarantine"} <= set(found)
    main(["list"])
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(found) and all(line.split()[0] in found for line in out)
