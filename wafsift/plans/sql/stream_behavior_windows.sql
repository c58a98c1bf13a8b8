SELECT * FROM behavior_windows
