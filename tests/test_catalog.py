import re
from pathlib import Path

from martloom.catalog import get_jobs


def test_documented_job_list_matches_catalog():
    documented_jobs = re.findall(
        r"^\| `(\w+)` \| (.*) \|$",
        (Path(__file__).parents[1] / "docs/jobs.md").read_text(),
        re.M,
    )
    assert documented_jobs == [
        (name, job.__doc__.splitlines()[0]) for name, job in get_jobs().items()
    ]
