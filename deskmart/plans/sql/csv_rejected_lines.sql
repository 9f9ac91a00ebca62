SELECT file_name, line_no, fault AS reason, line FROM csv_lines WHERE fault != 'header'
