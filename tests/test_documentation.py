"""Check that the documentation stays in sync with the code."""

import inspect
from pathlib import Path

from barrelmart import settings
from barrelmart.cli import main

DOCS_DIR = Path(__file__).parents[1] / "docs"


def test_job_page_is_up_to_date(capsys):
    main(["jobs", "--markdown"])
    assert (DOCS_DIR / "jobs.md").read_text(encoding="utf-8") == capsys.readouterr().out


def test_every_setting_is_listed_with_its_default():
    page = (DOCS_DIR / "operations.md").read_text(encoding="utf-8")
    for _, setting in inspect.getmembers(
        settings, lambda member: isinstance(member, settings.Setting)
    ):
        assert f"| `{setting.key}` | {setting.default or 'none'} |" in page
