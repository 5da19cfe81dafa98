SELECT file_path, line_no, line FROM code_lines WHERE contains(lower(line), 'import')
