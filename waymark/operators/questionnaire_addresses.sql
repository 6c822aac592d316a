-- Raw address rows from the questionnaires of eligible participants who completed it:
-- 25 slots, backup fallback for city, state, zip and country, slots with some value.
WITH
    slots(address_nickname, question, street_num, street_name, apartment_num, city, state, zip_code, country,
          backup_question, backup_city, backup_state, backup_zip_code, backup_country,
          cross_question, cross_street_1, cross_street_2) AS (VALUES
        ('home_address_01', '121490150', '255248624', '945532934', '469838242', '303500597', '195068098', '202784871', '831127170', '920576363', '725583683', '917021073', '970000442', '500100435', '804504024', '105043152', '543135391'),
        ('home_address_02', '574985342', '985267931', '111275683', '129226572', '536516743', '283900560', '467947502', '368486703', '444145120', '288498031', '195845897', '936129960', '924583345', '398762737', '553357862', '474541595'),
        ('home_address_03', '828086036', '875706715', '645150792', '585360350', '588699608', '544692849', '335435992', '337088272', '752101258', '648495207', '300933270', '649864362', '723108194', '961572487', '469679476', '216954796'),
        ('home_address_04', '680046149', '130174162', '563832508', '817839081', '930511603', '756548442', '455968200', '728704613', '879180101', '931999203', '486511102', '267027102', '734345879', '746604821', '423713680', '555767576'),
        ('home_address_05', '274189667', '838725845', '565515774', '848348504', '742177990', '843508307', '554901696', '819429013', '212343294', '445867902', '348049244', '684217044', '600319581', '298296694', '915527263', '325919807'),
        ('home_address_06', '113930886', '306805272', '819844467', '164233037', '418702418', '101219440', '127963610', '882731998', '255474241', '218334768', '394294282', '803526907', '941168091', '205492848', '756458580', '481599610'),
        ('home_address_07', '809728747', '351559015', '903490632', '906119853', '703944664', '390463636', '256790385', '915222355', '201906316', '476697171', '605344820', '814644814', '627992821', '581231591', '732107715', '803219073'),
        ('home_address_08', '539057792', '893639464', '438475588', '194165243', '744290061', '516936572', '673034401', '489019597', '864213677', '280877371', '463064782', '865310914', '900377581', '123104885', '707276214', '462701424'),
        ('home_address_09', '537011756', '988266183', '709374950', '853931010', '351559021', '290370013', '453691095', '202104231', '964853797', '548773158', '487043303', '659122266', '388427546', '890661849', '174111872', '735022625'),
        ('home_address_10', '171937884', '264707783', '666011940', '981594981', '282089547', '612617245', '674024553', '886247195', '787064287', '891573875', '862255177', '972332937', '429200007', '902193418', '633590687', '857265979'),
        ('home_address_11', '828766803', '622968789', '696874548', '450630128', '309461541', '789637860', '795253129', '780298998', '878688378', '706592013', '585473282', '814137809', '876521406', '440597740', '573998459', '760197341'),
        ('seasonal_address_01', '376408004', '234037089', '416862112', '671149035', '556576930', '304326324', '812433386', '477319994', '173413183', '416620941', '915859406', '354833686', '661148931', '200086909', '351319555', '154163153'),
        ('seasonal_address_02', '279093430', '476938134', '561635035', '134210521', '715370929', '109991481', '494380686', '440796912', '657986901', '726739712', '149514187', '845446624', '677739650', '509526051', '542763783', '351069956'),
        ('seasonal_address_03', '143927994', '119483547', '194338739', '387077376', '113352592', '768114466', '938180781', '733365745', '564684946', '148846635', '192663941', '245044197', '261025083', '370121390', '580185896', '599607007'),
        ('seasonal_address_04', '935378391', '785588454', '419659205', '653181757', '733619119', '843680322', '716343828', '497260033', '558981691', '571926996', '645589113', '701056236', '398249766', '192184336', '117544868', '868650023'),
        ('seasonal_address_05', '320166033', '275244758', '688216428', '843674851', '570311888', '557852952', '970217879', '452103273', '194944818', '101804763', '502068619', '787391994', '540340377', '763354979', '677922318', '424347938'),
        ('seasonal_address_06', '383535171', '666445636', '398622449', '521925072', '888514303', '905002640', '687407917', '932828568', '508587741', '686611963', '900950849', '103689435', '659457234', '355179190', '115195973', '706861475'),
        ('seasonal_address_07', '133566757', '199489170', '605155921', '300476868', '384403974', '585153023', '248996395', '525778327', '293954660', '860984191', '892150843', '230376384', '526462982', '851731394', '993557817', '110516520'),
        ('seasonal_address_08', '509553290', '295693777', '646099557', '886284650', '367684056', '389478638', '949478044', '298170847', '268612977', '599753334', '467126157', '421779583', '587765197', '172669345', '520630754', '142318726'),
        ('seasonal_address_09', '239279719', '143093472', '746619983', '911964974', '711881258', '390941579', '737885885', '603853574', '216096388', '450433102', '181005197', '855530921', '589689090', '921998144', '872527709', '686647703'),
        ('seasonal_address_10', '778711683', '117703279', '734790700', '278164536', '160188014', '596751155', '624226136', '807127029', '757983656', '983038259', '313586037', '158186064', '274940131', '670316988', '306092529', '258544530'),
        ('childhood_address_01', '632533534', '284547539', '802585033', '746533238', '128827522', '439447560', '286781627', '733929451', '264797252', '890792569', '451394598', '984908796', '847327251', '469914719', '952124199', '204186397'),
        ('current_work_address_01', '596318751', '493984171', '253017624', '404141282', '959804472', '774707280', '182144476', '294634899', '263588196', '583500714', '742105146', '101341673', '237204853', '845811202', '510435329', '520264332'),
        ('previous_work_address_01', '992180692', '903896611', '855583262', '371588177', '962868433', '108530997', '110852652', '867109611', '350394531', '652022112', '730666903', '168091937', '132779701', '733317111', '584350267', '840147245'),
        ('school_address_01', '914696832', '970996351', '249657148', '190883115', '161170041', '660217075', '884494489', '403679963', '668887646', '225725599', '977086216', '997041632', '147113671', '443679537', '494271326', '952170182')
    ),
    fields AS (
        SELECT address_nickname, question, 'D_' || question || '_D_' || street_num AS column_name, 'street_num' AS role FROM slots
        UNION ALL SELECT address_nickname, question, 'D_' || question || '_D_' || street_name AS column_name, 'street_name' AS role FROM slots
        UNION ALL SELECT address_nickname, question, 'D_' || question || '_D_' || apartment_num AS column_name, 'apartment_num' AS role FROM slots
        UNION ALL SELECT address_nickname, question, 'D_' || question || '_D_' || city AS column_name, 'city' AS role FROM slots
        UNION ALL SELECT address_nickname, question, 'D_' || question || '_D_' || state AS column_name, 'state' AS role FROM slots
        UNION ALL SELECT address_nickname, question, 'D_' || question || '_D_' || zip_code AS column_name, 'zip_code' AS role FROM slots
        UNION ALL SELECT address_nickname, question, 'D_' || question || '_D_' || country AS column_name, 'country' AS role FROM slots
        UNION ALL SELECT address_nickname, question, 'D_' || backup_question || '_D_' || backup_city AS column_name, 'backup_city' AS role FROM slots
        UNION ALL SELECT address_nickname, question, 'D_' || backup_question || '_D_' || backup_state AS column_name, 'backup_state' AS role FROM slots
        UNION ALL SELECT address_nickname, question, 'D_' || backup_question || '_D_' || backup_zip_code AS column_name, 'backup_zip_code' AS role FROM slots
        UNION ALL SELECT address_nickname, question, 'D_' || backup_question || '_D_' || backup_country AS column_name, 'backup_country' AS role FROM slots
        UNION ALL SELECT address_nickname, question, 'D_' || cross_question || '_D_' || cross_street_1 AS column_name, 'cross_street_1' AS role FROM slots
        UNION ALL SELECT address_nickname, question, 'D_' || cross_question || '_D_' || cross_street_2 AS column_name, 'cross_street_2' AS role FROM slots
    ),
    responses AS (SELECT row_number() OVER () AS response_id, * FROM questionnaire),
    long AS (
        UNPIVOT responses ON COLUMNS(* EXCLUDE (response_id, Connect_ID)) INTO NAME column_name VALUE v
    ),
    slot_values AS (
        SELECT l.response_id, l.Connect_ID, f.address_nickname, f.question,
               max(CASE WHEN f.role = 'street_num' THEN l.v END) AS street_num,
               max(CASE WHEN f.role = 'street_name' THEN l.v END) AS street_name,
               max(CASE WHEN f.role = 'apartment_num' THEN l.v END) AS apartment_num,
               max(CASE WHEN f.role = 'city' THEN l.v END) AS city,
               max(CASE WHEN f.role = 'state' THEN l.v END) AS state,
               max(CASE WHEN f.role = 'zip_code' THEN l.v END) AS zip_code,
               max(CASE WHEN f.role = 'country' THEN l.v END) AS country,
               max(CASE WHEN f.role = 'backup_city' THEN l.v END) AS backup_city,
               max(CASE WHEN f.role = 'backup_state' THEN l.v END) AS backup_state,
               max(CASE WHEN f.role = 'backup_zip_code' THEN l.v END) AS backup_zip_code,
               max(CASE WHEN f.role = 'backup_country' THEN l.v END) AS backup_country,
               max(CASE WHEN f.role = 'cross_street_1' THEN l.v END) AS cross_street_1,
               max(CASE WHEN f.role = 'cross_street_2' THEN l.v END) AS cross_street_2
        FROM long l JOIN fields f ON l.column_name = f.column_name
        GROUP BY l.response_id, l.Connect_ID, f.address_nickname, f.question
    ),
    chosen AS (
        SELECT Connect_ID, question AS address_src_question_cid, address_nickname,
               street_num, street_name, apartment_num,
               coalesce(city, backup_city) AS city, coalesce(state, backup_state) AS state,
               coalesce(zip_code, backup_zip_code) AS zip_code, coalesce(country, backup_country) AS country,
               cross_street_1, cross_street_2
        FROM slot_values
    ),
    complete AS (
        SELECT CAST(Connect_ID AS VARCHAR) AS Connect_ID FROM participants
        WHERE Connect_ID IS NOT NULL AND d_821247024 = 197316935 AND d_831041022 = 104430631
          AND d_663265240 = 231311385
    ),
    questionnaire_rows AS (
        SELECT c.Connect_ID, CAST(NULL AS TIMESTAMPTZ) AS ts_user_profile_updated, address_src_question_cid,
               address_nickname, 'module4' AS address_source, CAST(NULL AS BIGINT) AS historical_order,
               CAST(NULL AS VARCHAR) AS address_line_1, CAST(NULL AS VARCHAR) AS address_line_2,
               street_num, street_name, apartment_num, city, state, zip_code, country, cross_street_1, cross_street_2
        FROM chosen c JOIN complete p ON c.Connect_ID = p.Connect_ID
        WHERE (street_num IS NOT NULL AND street_num <> '') OR (street_name IS NOT NULL AND street_name <> '') OR (apartment_num IS NOT NULL AND apartment_num <> '') OR (city IS NOT NULL AND city <> '') OR (state IS NOT NULL AND state <> '') OR (zip_code IS NOT NULL AND zip_code <> '') OR (country IS NOT NULL AND country <> '') OR (cross_street_1 IS NOT NULL AND cross_street_1 <> '') OR (cross_street_2 IS NOT NULL AND cross_street_2 <> '')
    )
SELECT Connect_ID, ts_user_profile_updated, $as_of AS ts_address_delivered, address_src_question_cid,
       address_nickname, address_source, historical_order, address_line_1, address_line_2,
       street_num, street_name, apartment_num, city, state, zip_code, country, cross_street_1, cross_street_2
FROM questionnaire_rows
