"""How neighbourhoods are cut into pieces."""

import numpy as np
import pytest

from emporium.llm.neighbourhoods import pack_words, search_neighbourhoods
from emporium.llm.signature_tree import sets_tree


@pytest.fixture()
def many_tasks(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_a_neighbourhood_over_many_tasks_is_searched_in_few_pieces(spark, many_tasks):
    words = pack_words(np.arange(1, 21, dtype=np.uint64))
    sets = spark.createDataFrame([(7, 20, key, bytearray(words)) for key in range(400)], "hood long, n long, set_key long, words binary")

    def sizes(x, y):
        return np.array([len(x.sets)]), np.array([0 if y is None else len(y.sets)])

    searches = search_neighbourhoods(sets, lambda x: sets_tree(x.sets), sizes, 80).collect()
    assert [tuple(row) for row in searches] == [(400, 0)]
