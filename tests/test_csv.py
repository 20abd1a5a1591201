import codecs

import pytest
from zonescore.sources.tables import conform_source


def test_columns_that_a_source_lacks(spark):
    register = spark.createDataFrame([("Centro", "1")], "BAIRRO string, ID string")
    assert conform_source(register, "firms").first().permit_flag == "S"
    with pytest.raises(ValueError, match="zone_name"):
        conform_source(register.select("ID"), "firms")
