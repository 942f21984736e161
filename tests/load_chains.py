"""Synthetic load-chain events and a sequential reference implementation of the chain state machine."""

import random
from datetime import datetime, timedelta


def random_chain_events(count: int) -> list[dict]:
    """Generate unordered events with tied timestamps, skewed so that a third belong to one chain."""
    rng = random.Random(5)
    return [
        {
            "id": event_id,
            "tipo": "CONTROL",
            "fecha_hora": datetime(2024, 1, 1) + timedelta(minutes=rng.randrange(200)),
            "cadena": "busy" if event_id % 3 == 0 else str(rng.randrange(count // 15)),
            "raiz": rng.choice(["REC", "RECIBOS", "C_ODLD", *"ABCDEFGHIJ"]),
            "estado": rng.choice([1] * 14 + [-1, 0, *range(2, 10)]),
        }
        for event_id in range(count)
    ]


def replay_sequentially(
    events: list[dict], expected_files: int = 5, exact_names: bool = False
) -> tuple[list, list]:
    """Replay events in timestamp order and return the control rows and the ids of the ignored events."""
    chains, ignored = {}, []
    for event in sorted(events, key=lambda event: (event["fecha_hora"], event["id"])):
        state, files, _ = chains.get(event["cadena"], (None, [], None))
        file = "ODL" + event["raiz"]
        if event["estado"] not in (1, 3) if state is None else event["estado"] < state:
            ignored.append(event)
            continue
        if state is None:
            state, files = event["estado"], [file]
        elif state > 1:
            state = event["estado"]
        elif file in (files if exact_names else "_".join(files)):
            state = 3
        else:
            files = [*files, file]
            state = 2 if len(files) == expected_files else 1
        chains[event["cadena"]] = (state, files, event["fecha_hora"])
    rows = [
        (
            f"ODL_{name}",
            state,
            len(files),
            "_".join(files),
            updated_at,
            sum(event["cadena"] == name for event in ignored),
        )
        for name, (state, files, updated_at) in chains.items()
    ]
    return sorted(rows), sorted(event["id"] for event in ignored)
