-- Every slot of the grid, with the path of the file that its reading came from.
SELECT turbine_id, "timestamp", measurement_date, source_file AS source_path, is_gap_filled
FROM {{ grid_slots input_records=tree_records }}
