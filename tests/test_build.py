import logging
import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from starloom.models.graph import MAIN, load_models, get_model_definitions
from starloom.plans import sql
from tests.samples import CLEAN_TABLES, write_tables


def test_all_star_schema_columns_are_documented(spark, clean_dir):
    schema_doc = (Path(__file__).parents[1] / "docs" / "star-schema.md").read_text()
    sections = dict(section.split("\n", 1) for section in schema_doc.split("\n## "))
    models = load_models(spark, clean_dir)
    for name in (
        model.name
        for model in get_model_definitions().values()
        if model.namespace == MAIN
    ):
        assert sorted(re.findall(r"`(\w+)`", sections[name])) == sorted(
            models[name].columns
        )
