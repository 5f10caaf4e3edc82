-- Lines whose document exists in the lines' own source.
select l.*
from doc_lines l
where (l.source = 'backoffice' and l.doc_id in (select doc_id from bo_headers))
   or (l.source = 'pos' and l.doc_id in (select doc_id from pos_register))
