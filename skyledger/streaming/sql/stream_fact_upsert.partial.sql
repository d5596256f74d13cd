SELECT date_id, city_id, condition_id, temp, stage_id FROM ${merged_facts}
