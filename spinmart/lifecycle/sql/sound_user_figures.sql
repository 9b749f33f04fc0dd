-- uses: lines_of_sound_files as log_lines, user_figures
SELECT * FROM user_figures
