SELECT date_id, city_id, condition_id, temp,
       if(merge_action = 'kept', insert_time, TIMESTAMP '2025-03-01') AS insert_time, merge_action
FROM ${merged_facts}
