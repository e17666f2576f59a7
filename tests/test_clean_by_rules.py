"""Cleaning by rules given as data."""

from __future__ import annotations

import pytest

from martkit.plans import sales
from martkit.plans.clean import clean_by_rules
from tests.conftest import sf_dir
from tests.helpers import ALIASES, LINE_SCHEMA, line

RULES = "Source_Column string, Data_Type string, Max_Length int"


def test_rules_choose_columns_types_and_lengths(spark):
    raw = spark.createDataFrame([
        line(1, "Ana Ray", "Anvil", note=None, quantity=2.9), line(2, None, "Clamp"),
        line(3, "NA", "Clamp"), line(4, "B\u00e9 Lind", "Saw", country="usa", quantity=-1.5),
        line(4, "B\u00e9 Lind", "Saw", country="usa", quantity=-1.5)], LINE_SCHEMA)
    aliases = spark.createDataFrame(ALIASES, "Alias string, Canonical string")
    rules = [("Customer_Name", "string", 3), ("Country", "string", 8), ("Quantity", "int", None)]
    got = clean_by_rules(raw, spark.createDataFrame(rules, RULES), aliases)
    assert got.columns == ["Row_ID", "Customer_Name", "Country", "Quantity"]
    assert sorted(map(tuple, got.collect())) == [
        (1, "Ana", "United S", 2), (4, "B\u00e9 ", "usa", -1), (4, "B\u00e9 ", "usa", -1)]
    with pytest.raises(ValueError, match="Colour"):
        clean_by_rules(raw, spark.createDataFrame([("Colour", "string", 5)], RULES), aliases)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_model_rules_keep_every_fully_clean_row(spark, name):
    by_rules = sales.clean_by_model(spark, sf_dir(name))
    full = sales.clean_and_split(spark, sf_dir(name))
    assert full.select("Row_ID").exceptAll(by_rules.select("Row_ID")).isEmpty()
    assert by_rules.schema["Order_Date"].dataType.simpleString() == "date"
    assert by_rules.schema["Quantity"].dataType.simpleString() == "int"
