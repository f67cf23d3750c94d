"""Connect what is similar within groups, however large a group is.

A group's items are compared by an index that a caller supplies. A large group
is cut into parts that separate tasks search; what is not connected with the
group's leader after that has yet to visit the other parts. Items in the
leader's component need no search of their own: a link between it and anything
outside is found from the outside.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_output_dir, write_table

BUCKETS = 12  # small groups are handed to Python together, up to a part's size divided by this


class GroupIndex(Protocol):
    """Items of a group, given in bytes; finds those linked to one of them."""

    def __init__(self, items: list[bytes]) -> None: ...

    def linked_to(self, item: int) -> np.ndarray: ...


def spanning_links(index: GroupIndex, components: np.ndarray, asked: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links between items that connect everything linked, without links inside a component.

    Searches for ``asked`` items, or else for the first one and for all that
    stay outside its component.
    """
    label, links = np.unique(components, return_inverse=True)[1], []
    for item in range(len(label)) if asked is None else np.flatnonzero(asked):
        if asked is None and item and label[item] == label[0]:
            continue
        found = index.linked_to(item)
        found = found[label[found] != label[item]]
        for other, first in zip(*np.unique(label[found], return_index=True)):
            links.append((int(item), int(found[first])))
            label[label == other] = label[item]
    return links


def connected(links: DataFrame) -> DataFrame:
    """Component of every item in ``links`` (a, b): set_id, component.

    Every item joins its smallest neighbour and links are redrawn between the
    joined items, which at least halves the items that still have links.
    """
    keep = lambda table: write_table(table, new_output_dir(links.sparkSession, "components"))
    edges = keep(links.union(links.select("b", "a")).distinct())
    found = edges.select(F.col("a").alias("set_id"), F.col("a").alias("component")).distinct()
    while not edges.isEmpty():
        parents = keep(edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("to")))
        found = keep(found.join(parents, found["component"] == parents["a"], "left")
                     .select("set_id", F.coalesce("to", "component").alias("component")))
        ends = parents.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        edges = keep(edges.join(parents, "a").join(ends, "b").where("to <> to_b")
                     .select(F.col("to").alias("a"), F.col("to_b").alias("b")).distinct())
    return found


def group_components(members: DataFrame, items: DataFrame, index: Callable[[list[bytes]], GroupIndex], part_size: int) -> DataFrame:
    """Components of linked items: set_id, component; items linked with nothing are left out.

    ``members`` (set_id, leader, size) names the groups of every item, the
    leader itself among them, and ``items`` (set_id, data) holds what ``index``
    compares. A part holds items of ``part_size`` together.
    """
    keep = lambda table, name: write_table(table, new_output_dir(members.sparkSession, name))
    members = keep(members, "members")
    groups = members.groupBy("leader").agg(F.sum("size").alias("total"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = keep(groups.select("leader", "total", F.ceil(F.col("total") / part_size).cast("int").alias("parts")), "group-parts")
    placed = members.join(groups, "leader").withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int"))
    buckets = math.ceil((groups.agg(F.sum("total")).first()[0] or 0) * BUCKETS / part_size) or 1

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, group in rows.groupby(["leader", "part"], sort=False):
            group = group.sort_values(["first", "set_id"], ascending=[False, True])
            names, asked = group["set_id"].to_numpy(), group["asked"].to_numpy()
            found = spanning_links(index(group["data"].to_list()), group["component"].to_numpy(), asked if asked.any() else None)
            links += [(names[a], names[b]) for a, b in found]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    def searched(rows: DataFrame) -> DataFrame:
        rows = rows.select("set_id", "leader", "part", "component", "first", "asked").join(items.select("set_id", "data"), "set_id")
        return keep(rows.withColumn("bucket", F.pmod(F.xxhash64("leader", "part"), F.lit(buckets)))
                    .groupBy("bucket").applyInPandas(search, "a long, b long"), "links")

    everywhere = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    leads = F.col("set_id") == F.col("leader")
    homes = placed.where(~leads).unionByName(placed.where(leads).withColumn("part", everywhere))
    links = searched(homes.withColumns({"component": F.col("set_id"), "first": leads, "asked": F.lit(False)}))
    component = connected(links)

    large = placed.where("parts > 1").where(~leads)
    if large.isEmpty():
        return component
    own = large.join(component, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    leading = component.select(F.col("set_id").alias("leader"), F.col("component").alias("leading"))
    apart = own.join(leading, "leader", "left").where(F.col("component") != F.coalesce("leading", "leader"))
    askers = keep(apart.withColumn("home", F.col("part")).withColumn("part", everywhere).where("part <> home")
                  .select("set_id", "leader", "part", "component"), "askers")
    if askers.isEmpty():
        return component
    hosts = own.join(askers.select("leader", "part").distinct(), ["leader", "part"], "left_semi").select(askers.columns)
    both = hosts.withColumn("asked", F.lit(False)).union(askers.withColumn("asked", F.lit(True)))
    return connected(links.union(searched(both.withColumn("first", F.lit(False)))))
