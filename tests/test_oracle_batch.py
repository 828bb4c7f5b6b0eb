"""Every batch job against its DuckDB statement, on the small tables and on the odd copy."""

import pytest

from shopflow.plans import (count_messages, event_files, partials, reports, shop_events,
                            shop_reports, topic_messages)
from tests.conftest import tables_dir
from tests.oracle import assert_same

MODULES = [shop_events, shop_reports, topic_messages, count_messages, partials, reports, event_files]
CASES = [(mod.__name__.rsplit(".", 1)[1], name[:-4].lower(), mod)
         for mod in MODULES for name in dir(mod)
         if name.endswith("_SQL") and not name.startswith("_")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module_name,job,module", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, folder, module_name, job, module):
    d = tables_dir(folder)
    result = getattr(module, job)(spark, d)
    assert_same(result, getattr(module, job.upper() + "_SQL"), d)
