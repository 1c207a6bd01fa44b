"""Brute-force Python reference implementations for queries that cannot be expressed in SQL."""

import json
import re
from collections import defaultdict
from typing import NamedTuple

import numpy as np

from tests.builders import read_export


class Side(NamedTuple):
    match: dict
    colour: str
    teams: set[str]
    opponents: set[str]
    score: int
    other_score: int


def all_sides(root: str) -> list[Side]:
    sides = []
    for match in {row["key"]: row for row in read_export(root, "matches")}.values():
        teams = {
            colour: set(match[f"{colour}_teams"] or ()) - {None}
            for colour in ("red", "blue")
        }
        for own, other in (("red", "blue"), ("blue", "red")):
            sides.append(
                Side(
                    match,
                    own,
                    teams[own],
                    teams[other],
                    match[f"{own}_score"],
                    match[f"{other}_score"],
                )
            )
    return sides


def read_played_sides(root: str) -> list[Side]:
    scored_sides = (
        side for side in all_sides(root) if None not in (side.score, side.other_score)
    )
    return [side for side in scored_sides if min(side.score, side.other_score) >= 0]


def group_sides(sides: list[Side], *columns: str) -> dict[tuple, list[Side]]:
    groups = defaultdict(list)
    for side in sides:
        groups[tuple(side.match[column] for column in columns)].append(side)
    return dict(sorted(groups.items()))


def teams_of(sides: list[Side]) -> set[str]:
    return {team for side in sides for team in side.teams}


def read_sides_with_breakdowns(
    root: str, field_paths: list[str]
) -> list[tuple[Side, list[int]]]:
    """Return ``(side, values)`` for played sides whose 2026 breakdown has an integer at every dotted path."""
    breakdowns = {
        row["key"]: row
        for row in read_export(root, "score_breakdowns")
        if row["year"] == 2026
    }

    def extract_int(side: Side, path: str) -> int | None:
        try:
            value = json.loads(breakdowns[side.match["key"]]["score_breakdown"])[
                side.colour
            ]
            for field in path.split("."):
                value = value[field]
        except (KeyError, TypeError, ValueError):
            return None
        return (
            int(value)
            if re.fullmatch(r"-?\d+", str(value)) and -(2**31) <= int(value) < 2**31
            else None
        )

    extracted = (
        (side, [extract_int(side, path) for path in field_paths])
        for side in read_played_sides(root)
    )
    return [(side, values) for side, values in extracted if None not in values]


def compute_score_contributions(root: str) -> list[tuple]:
    rows = []
    for (event_key, level), sides in group_sides(
        read_played_sides(root), "event_key", "comp_level"
    ).items():
        teams = sorted(teams_of(sides))
        if level == "qm" and teams:
            design = np.array(
                [[team in side.teams for team in teams] for side in sides], dtype=float
            )
            scores = np.array([side.score for side in sides], dtype=float)
            coefficients = np.linalg.solve(
                design.T @ design + 0.1 * np.eye(len(teams)), design.T @ scores
            )
            rows += zip(
                [event_key] * len(teams),
                teams,
                map(int, design.sum(axis=0)),
                coefficients.tolist(),
            )
    return rows


def elo_ratings(root: str) -> list[tuple]:
    ratings, rows = defaultdict(lambda: 1500.0), []
    for (year,), sides in group_sides(read_played_sides(root), "year").items():
        residuals = defaultdict(list)
        for side in (side for side in sides if side.teams and side.opponents):
            rating, opponent_rating = (
                np.mean([ratings[team] for team in teams])
                for teams in (side.teams, side.opponents)
            )
            outcome = (np.sign(side.score - side.other_score) + 1) / 2
            for team in side.teams:
                residuals[team].append(
                    outcome - 1 / (1 + 10 ** ((opponent_rating - rating) / 400))
                )
        for team, team_residuals in residuals.items():
            ratings[team] += 400 * float(np.mean(team_residuals))
            rows.append((year, team, len(team_residuals), ratings[team]))
    return rows


def win_graph_ranks(root: str) -> list[tuple]:
    sides = group_sides(read_played_sides(root), "year").get((2026,), [])
    team_index = {team: position for position, team in enumerate(teams_of(sides))}
    if not team_index:
        return []
    weights = np.zeros((len(team_index), len(team_index)))
    for side in (side for side in sides if side.score < side.other_score):
        for loser in side.teams:
            for winner in side.opponents - {loser}:
                weights[team_index[loser], team_index[winner]] += 1
    weights[weights.sum(axis=1) == 0] = 1
    pagerank = np.full(len(team_index), 1 / len(team_index))
    for _ in range(20):
        pagerank = (
            0.15 / len(team_index) + 0.85 * (pagerank / weights.sum(axis=1)) @ weights
        )
    return list(zip(team_index, pagerank.tolist()))


def circuits(root: str) -> list[tuple]:
    rows = []
    for (year,), season_sides in group_sides(all_sides(root), "year").items():
        components: list[set[str]] = []
        for teams in map(teams_of, group_sides(season_sides, "event_key").values()):
            overlapping = [component for component in components if component & teams]
            components = [
                component for component in components if not component & teams
            ] + [teams.union(*overlapping)]
        rows += [
            (year, team, min(component), len(component))
            for component in components
            for team in component
        ]
    return rows


def partner_distances(root: str, start: str = "team7") -> list[tuple]:
    sides = read_played_sides(root)
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier, depth = (
            teams_of([side for side in sides if side.teams & frontier])
            - set(distances),
            depth + 1,
        )
    return [(team, distances.get(team)) for team in teams_of(sides)]
