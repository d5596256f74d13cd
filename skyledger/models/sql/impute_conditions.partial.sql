SELECT id, conditions FROM stage_observation WHERE conditions IS NULL OR date >= '2025-02-01'
